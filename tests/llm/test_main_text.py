"""Tests for main text extraction. All pages defined here are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_text_from_html,
)
from tallyhouse.llm.min_cut import find_source_side
from tests.llm.corpora import prose, text_of, with_conflicting_columns
from tests.support import make_df, rows

FIRST, SECOND, NOISE = (text_of(prose(seed, 40)) + "." for seed in (1, 2, 3))
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Yes</p><h2>Next part</h2><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"A title\n{FIRST}\nYes\nNext part\n{SECOND}"
LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p {{}}</style></head><header><h1>Site</h1></header>
        <nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><section><p>{NOISE}</p></section></main>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer><script>a = "<p>b</p>"</script>""",
    "named": f"""<body class="has-sidebar"><div id="topMenu">{LINKS_HTML}</div>
        <div class="cookie-notice">{NOISE}</div><div class="post with-ads">{ARTICLE_HTML}</div>
        <div id="comments"><article><p>{NOISE} {NOISE} {NOISE}</p></article></div>""",
    "unnamed": f"""<div>{LINKS_HTML}</div><div class="x1">{ARTICLE_HTML}</div>
        <div><div><p>{NOISE}</p></div><div><p>Me too!</p></div></div><div>&copy; 2020 Us</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Us</table>",
    "wrapped in a form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "interrupted": f"""<article><header><h1>A title</h1>By us</header><p>{FIRST}<p>Yes
        <div class="advert">{NOISE}</div><form><label>Mail</label><button>Go</button></form>
        <h2>Next part</h2><p hidden>{NOISE}</p><!-- <p>old</p> --><p>{SECOND}</p>
        <div>{LINKS_HTML}</div><footer>Filed under x</footer></article>""",
    "paragraphs as divisions": f"""<div>{LINKS_HTML}</div><div><h1>A title</h1><div>{FIRST}</div>
        <div><div>Yes</div></div><h2>Next part</h2><div><p>{SECOND}</div></div>
        <div>{NOISE}</div>""",
    "in two parts": f"""<h1>A title</h1><div class="t"><p>{FIRST}<p>Yes</div><div>Sponsored</div>
        <div class="t"><h2>Next part</h2><p>{SECOND}</div>
        <div><h3>2 Comments</h3><p>{NOISE}<p>{NOISE}</div>""",
    "line breaks": f"<h1>A title</h1>{FIRST}<br> <br/>Yes<h2>Next<br>part</h2>{SECOND}",
    "teaser as article": f"<div>{ARTICLE_HTML}</div><div><article>More on this</article></div>",
    "teasers beside the article": f"""<main><article>{ARTICLE_HTML}</article>
        <div><article><h2>Elsewhere</h2><p>{NOISE}</p></article>
        <article><h1>Also new</h1><p>In short.</p></article></div></main>""",
    "comments as articles": f"""<article>{ARTICLE_HTML}<section><article><p>{NOISE} {NOISE} {NOISE}</p>
        </article><article><p>Me too!</p></article></section></article>""",
    "body as inner article": f"""<article><h1>A title</h1><article><p>{FIRST}<p>Yes
        <h2>Next part</h2><p>{SECOND}</article></article>""",
    "comments under a heading": f"""<main>{ARTICLE_HTML}<h2>2 comments</h2><h3>A reader</h3><p>{NOISE}</p>
        <div><p>{NOISE}</p></div></main>""",
    "states in class names": f"""<div class="menu-open"><div>{LINKS_HTML}</div>
        <article class="comments-open share-enabled">{ARTICLE_HTML}</article></div>
        <div class="comments">{NOISE * 4}</div>""",
    "fallback for a film": f"<article>{ARTICLE_HTML}<video><p>{NOISE}</p></video></article>",
}


@pytest.fixture(scope="module", params=["prior", "learnt"])
def weights(request, spark, sample):
    if request.param == "prior":
        return list(PRIOR_WEIGHTS.values())
    fitted_weights = fit_block_weights(read_table(spark, sample, "pages"))
    assert fitted_weights != list(PRIOR_WEIGHTS.values())
    return fitted_weights


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert extract_text_from_html(LAYOUTS[layout], weights) == ARTICLE_TEXT


def test_decodes_entities_once_and_normalizes_whitespace(weights):
    html = "<article><p> A&amp;amp;B\n\t&lt;p&gt; c<b>a</b>f&eacute;<br>&#x1F600;&nbsp;end."
    html += f" <![x]></i>&#{'9' * 5000};"
    assert (
        extract_text_from_html(html, weights)
        == "A&amp;B <p> café \U0001f600 end. \ufffd"
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_html = "<article>" + f"<p>{FIRST}</p>" * 20_000
    nested_html = "<div>" * 20_000 + ARTICLE_HTML
    htmls = [None, "", "<nav>Menu</nav>", "<<>></ <p", long_html, nested_html]
    values = [(i, None, html) for i, html in enumerate(htmls)] + [
        (None, "u", ARTICLE_HTML)
    ] * 2
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", values)
    )
    texts = [
        text
        for _, _, text in rows(
            extract_main_text(pages.withColumn("text", pages["url"]))
        )
    ]
    assert texts[:5] == [ARTICLE_TEXT, ARTICLE_TEXT, "", "", ""]
    assert texts[6:] == ["\n".join([FIRST] * 20_000), ARTICLE_TEXT]
    assert extract_main_text(pages.limit(0)).isEmpty()


NODES = st.integers(0, 6)


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 6)), max_size=14),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def cost(sides):
        unary_cost = sum(
            abs(score) for score, side in zip(node_scores, sides) if (score > 0) != side
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if sides[a] != sides[b]
        )

    expected = min(
        product([False, True], repeat=7), key=lambda sides: (cost(sides), sum(sides))
    )
    assert tuple(find_source_side(node_scores, edges)) == expected
