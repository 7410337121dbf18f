"""Classify text blocks into page regions based on the HTML structure."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from enum import Enum

from tallyhouse.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
)

# Headings that introduce a comment section or a list of related articles.
_COMMENTS_PATTERN = (
    r"(reader )?comments?|responses|replies|leave a (comment|reply|response)"
)
_RELATED_ARTICLES_PATTERN = r"related (articles|posts|stories)"
_ASIDE_HEADING_PATTERN = re.compile(
    rf"\W*\d*\s*({_COMMENTS_PATTERN}|{_RELATED_ARTICLES_PATTERN})[\W\d]*", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"\W*\d*\s*({_COMMENTS_PATTERN})[\W\d]*", re.IGNORECASE
)
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_MIN_PARAGRAPH_CHARS = 80


class PageRegion(Enum):
    """A block's region. Pages without a content landmark use LIKELY and UNLIKELY as a fallback."""

    CHROME = "in a menu, advert, comment or the like"
    ARTICLE = "in the declared article"
    BESIDE = "outside the declared article"
    LIKELY = "in the container with the most prose, or in one that continues it"
    UNLIKELY = "outside those containers"


def find_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self with multiple blocks and a non-prose tag."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_container = element.blocks > 1 and element.tag not in PROSE_TAGS
        containers[element] = element if is_container else containers[element.parent]
    return containers


def classify_regions(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    containers: Mapping[Element, Element],
) -> list[PageRegion]:
    boilerplate = _find_boilerplate(blocks, elements, containers)
    candidates = [block for block in blocks if block.element not in boilerplate]
    landmark = _find_content_landmark(candidates)
    likely_content = (
        set() if landmark else _find_likely_content(candidates, elements, containers)
    )
    secondary = _find_secondary_articles(candidates, elements)

    def classify(element: Element) -> PageRegion:
        if element in boilerplate:
            return PageRegion.CHROME
        if landmark:
            in_article = element.landmark >= landmark and element not in secondary
            return PageRegion.ARTICLE if in_article else PageRegion.BESIDE
        return PageRegion.LIKELY if element in likely_content else PageRegion.UNLIKELY

    return [classify(block.element) for block in blocks]


def _find_boilerplate(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    containers: Mapping[Element, Element],
) -> set[Element]:
    """Return boilerplate elements and their descendants."""
    asides = _find_asides_by_heading(blocks, elements, containers)
    boilerplate, article_header = set(), set()
    for element in elements[1:]:
        parent = element.parent
        hints = element.chrome_hints
        in_content = parent.landmark or parent.named_content
        if parent in article_header or (hints == {"header"} and in_content):
            article_header.add(element)
            hints -= {"header"}
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        is_wrapper = (
            element.has_title and 2 * element.characters > elements[0].characters
        )
        is_wrapper &= element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        if parent in boilerplate or (hints or element in asides) and not is_wrapper:
            boilerplate.add(element)
    # Within the article's header, only headings count as content.
    return boilerplate | {
        element for element in article_header if element.tag not in HEADING_TAGS
    }


def _find_asides_by_heading(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    containers: Mapping[Element, Element],
) -> set[Element]:
    """Return the containers and section elements introduced by a heading like "3 comments"."""

    def matches_heading(block: Block, pattern: re.Pattern) -> bool:
        return len(block.text) < _MIN_PARAGRAPH_CHARS and bool(
            pattern.fullmatch(block.text)
        )

    first_blocks = {containers[block.element]: block for block in reversed(blocks)}
    asides = {
        container
        for container, block in first_blocks.items()
        if matches_heading(block, _ASIDE_HEADING_PATTERN)
    }
    subheadings = (block for block in blocks if block.element.tag in _SUBHEADING_TAGS)
    comment_headings = {
        block.element
        for block in subheadings
        if matches_heading(block, _COMMENTS_HEADING_PATTERN)
    }
    # A section spans the heading's siblings, up to the next heading of equal or higher rank.
    open_heading_tags: dict[Element, str] = {}
    for element in elements:
        if element in comment_headings:
            open_heading_tags.setdefault(element.parent, element.tag)
        elif element.tag in HEADING_TAGS and element.tag <= open_heading_tags.get(
            element.parent, ""
        ):
            del open_heading_tags[element.parent]
        if element.parent in open_heading_tags:
            asides.add(element)
    return asides


def _find_secondary_articles(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return block elements outside the primary articles, or an empty set if none is primary.

    When an article has the title and body text, the others are treated as teasers or comments.
    """
    enclosing_article = {elements[0]: None}
    for element in elements[1:]:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )
    prose_chars = Counter()
    for block in blocks:
        prose_chars[enclosing_article[block.element]] += (
            0 if block.element.tag in HEADING_TAGS else block.prose
        )
    titled_articles = {
        enclosing_article[block.element]
        for block in blocks
        if block.element.tag == "h1"
    } - {None}
    max_chars = max((prose_chars[article] for article in titled_articles), default=0)
    if max_chars < _MIN_PARAGRAPH_CHARS:
        return set()
    primary_articles = {
        article for article in titled_articles if 3 * prose_chars[article] > max_chars
    }
    return {
        block.element
        for block in blocks
        if enclosing_article[block.element] not in primary_articles
    }


def _find_content_landmark(blocks: Sequence[Block]) -> int:
    """Return the highest landmark level that contains the main content, or 0 if there is none.

    Teasers are often marked up as articles, so require the title or over a quarter of the prose.
    """
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.landmark] += block.prose
    titled_levels = {
        block.element.landmark for block in blocks if block.element.tag == "h1"
    }
    return max(
        (
            n
            for n in prose_chars
            if n in titled_levels or 4 * prose_chars[n] > prose_chars.total()
        ),
        default=0,
    )


def _find_likely_content(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    containers: Mapping[Element, Element],
) -> set[Element]:
    prose_chars = Counter()
    scores = Counter()
    paragraph_counts = Counter()
    for block in blocks:
        container = containers[block.element]
        prose_chars[container] += block.prose
        scores[container] += (
            block.prose * (1 + block.element.named_content) * (1 + container.has_title)
        )
        paragraph_counts[container] += block.prose >= _MIN_PARAGRAPH_CHARS
    if not scores:
        return set()
    best = max(scores, key=scores.get)

    def is_continuation(container: Element) -> bool:
        same_markup = (container.parent, container.tag, container.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        is_substantial = (
            paragraph_counts[container] > 1
            and 3 * prose_chars[container] > prose_chars[best]
        )
        return (
            same_markup
            and bool(container.classes)
            or container.parent is best.parent
            and is_substantial
        )

    likely_content = {best, *filter(is_continuation, scores)}
    if best.tag == "section" and not best.has_title:
        likely_content.add(best.parent)
    for element in elements:
        if element.parent in likely_content:
            likely_content.add(element)
    return likely_content
