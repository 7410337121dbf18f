"""Parse an HTML page into visible text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HIDDEN_TAGS = set(
    """title script style noscript noframes template svg canvas audio video iframe object
    select datalist textarea button""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tr".split()
)
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())

# Optional end tags: maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Keywords in class, id and role attributes that indicate boilerplate or content.
BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search
    header masthead topbar banner footer foot contentinfo copyright legal
    sidebar side aside rail widget complementary related recommended trending popular tags
    cookie cookies consent gdpr notice alert popup modal dialog overlay paywall
    ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored
    form login signup subscribe newsletter share sharing social
    comment comments commentlist reply replies respond responses discussion""".split()
)
CONTENT_KEYWORDS = set("main article content post entry story".split())
# Names containing these (e.g. has-sidebar, comments-open) do not describe the element's role.
LAYOUT_KEYWORDS = set(
    "has with without no not open closed enabled disabled tag category".split()
)

MAIN_AREA, ARTICLE = 1, 2

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References this long are not valid code points, and int() raises on thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with role hints from its markup and text counts for its subtree."""

    tag: str
    parent: Element | None = None
    classes: str | None = None
    hidden: bool = False
    chrome_hints: frozenset[str] = frozenset()
    named_content: bool = False
    landmark: int = 0
    has_title: bool = False
    characters: int = 0
    blocks: int = 0


@dataclass(slots=True)
class Block:
    text: str
    linked_characters: int
    element: Element

    @property
    def prose(self) -> int:
        return len(self.text) - self.linked_characters


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the blocks and elements in document order. The first element is a synthetic root.

    Block text has character references decoded and whitespace collapsed to single spaces.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.characters += element.characters
        element.parent.blocks += element.blocks
        element.parent.has_title |= element.has_title
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        self.blocks: list[Block] = []
        self.elements = [root]
        # Stack of (open element, block-level element that owns its text).
        self.open = [(root, root)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # A single <br> is whitespace; consecutive ones end the block.
            if self.after_break:
                self.end_block()
            self.handle_data(" ")
            self.after_break = True
            return
        is_inline = tag in INLINE_TAGS or tag in HIDDEN_TAGS or self._in_hidden_phrase()
        if not is_inline:
            self.end_block()
            while (
                open_tag := self.open[-1][1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag not in VOID_TAGS:
            parent, block_element = self.open[-1]
            element = _build_element(tag, dict(attrs), parent)
            # Syntax highlighters use classes like "comment", which are not boilerplate in code.
            in_code = self.open_tags["pre"] or self.open_tags["code"]
            element.hidden |= is_inline and bool(element.chrome_hints) and not in_code
            self.elements.append(element)
            self.open.append((element, block_element if is_inline else element))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            element, block_element = self.open[-1]
            if element is block_element:
                self.end_block()
            self.open.pop()
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][0].hidden:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            self.linked += len(data.strip()) if self.open_tags["a"] else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            block_element = self.open[-1][1]
            block_element.characters += len(text)
            block_element.blocks += 1
            self.blocks.append(Block(text, min(self.linked, len(text)), block_element))
        self.pieces, self.linked = [], 0

    def _in_hidden_phrase(self) -> bool:
        element, block_element = self.open[-1]
        return element.hidden and not block_element.hidden


def _build_element(tag: str, attrs: dict[str, str | None], parent: Element) -> Element:
    keywords = set()
    hidden = parent.hidden or tag in HIDDEN_TAGS
    if attrs and tag not in ("html", "body"):
        # A heading's id is a slug of its text and does not indicate its role.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        for name in " ".join(attrs.get(key) or "" for key in keys).split():
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
            keywords |= set() if tokens & LAYOUT_KEYWORDS else tokens
        hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    landmark = (
        ARTICLE
        if tag == "article"
        else MAIN_AREA * ("main" in (tag, attrs.get("role")))
    )
    return Element(
        tag,
        parent,
        classes=attrs.get("class"),
        hidden=hidden,
        chrome_hints=frozenset(
            keywords & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
        ),
        named_content=parent.named_content or bool(keywords & CONTENT_KEYWORDS),
        landmark=max(landmark, parent.landmark),
        has_title=tag == "h1" or landmark == MAIN_AREA,
    )
