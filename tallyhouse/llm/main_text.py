"""Main-text extraction from HTML by minimum-cut labelling (after Greig et al., 1989).

A classifier scores each text block with its log odds of being content. The scores become the
capacities of edges from the source (content) or to the sink (boilerplate). Pairwise edges connect
blocks that are adjacent or share a container. The minimum cut is the labelling that best agrees
with both the classifier and the page structure, so a two-word paragraph is kept along with its
neighbours while a well-formed sentence in a menu is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from tallyhouse.llm.html_places import PageRegion, find_containers, classify_regions
from tallyhouse.llm.logistic import fit_logistic
from tallyhouse.llm.min_cut import find_source_side
from tallyhouse.llm.steps import take_bounded_sample, lot, materialize
from tallyhouse.llm.words import map_text_batches

# Block feature weights before training.
PRIOR_WEIGHTS = {
    "bias": -2.5,
    "log_words": 0.8,
    "linked_share": -4.0,
    "ends_sentence": 1.0,
    "heading": 1.5,
    "title": 3.5,
    "stock_phrase": -3.0,
}

# Per-region offset added to the log odds from a block's text features.
REGION_LOG_ODDS = {
    PageRegion.CHROME: -20.0,
    PageRegion.BESIDE: -8.0,
    PageRegion.UNLIKELY: -3.5,
    PageRegion.LIKELY: 2.0,
    PageRegion.ARTICLE: 4.0,
}

# The cost, in log odds, of giving two blocks different labels.
ADJACENT_COST = 0.3
SAME_CONTAINER_COST = 0.7
SAME_PARENT_COST = 0.5

# Phrases that indicate a short block is a notice or an ad.
BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|terms of|subscribe|sign (in|up)|log in|share this"
    r"|advertisement|sponsored|read more"
)

_SHORT_BLOCK_CHARS = 200
_PRIOR_STRENGTH = 0.05
_CAPACITY_SCALE = 100
_REGION_LABELS = {
    PageRegion.ARTICLE: 1.0,
    PageRegion.BESIDE: 0.0,
    PageRegion.CHROME: 0.0,
}


def fit_block_weights(
    pages: DataFrame, sample_pages: int = 2000, max_blocks: int = 20_000
) -> list[float]:
    """Train the block classifier on labels derived from semantic markup.

    Article blocks are positive examples and boilerplate blocks are negative. Training uses at most
    ``max_blocks`` blocks from about ``sample_pages`` pages. The features exclude that markup, so
    the classifier also works on pages without it. With no examples, the prior weights are returned.
    """
    pages = _select_html(pages)
    sample = pages.filter(lot("page_id", "url") * pages.count() < sample_pages)
    schema = "page_id bigint, number int, features array<double>, label double"
    blocks = materialize(map_text_batches(sample, _extract_training_blocks, schema))
    examples = take_bounded_sample(blocks, blocks.columns, max_blocks).toArrow()
    prior = list(PRIOR_WEIGHTS.values())
    if not len(examples):
        return prior
    features = np.array(examples["features"].to_pylist())
    labels = examples["label"].to_numpy()
    return fit_logistic(features, labels, _PRIOR_STRENGTH * len(labels), prior).tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` from ``html``, with one line per block.

    ``weights`` come from ``fit_block_weights``, which is run on ``pages`` by default. Malformed
    HTML is parsed as a browser would, where possible. Null or empty HTML and pages without content
    produce an empty string. Each input row produces one output row, even if its id is duplicated
    or null. Other columns are ignored.
    """
    weights = fit_block_weights(pages) if weights is None else list(weights)
    extract = partial(_extract_text_batch, weights=weights)
    return map_text_batches(
        _select_html(pages), extract, "page_id bigint, url string, text string"
    )


def extract_text_from_html(html: str, weights: Sequence[float]) -> str:
    blocks, elements = parse_page(html)
    containers = find_containers(elements)
    log_odds = map(
        partial(_compute_content_log_odds, weights),
        blocks,
        classify_regions(blocks, elements, containers),
    )
    terminal_capacities = [round(_CAPACITY_SCALE * value) for value in log_odds]
    edges = [
        (u, v, round(_CAPACITY_SCALE * cost))
        for u, v, cost in _build_block_edges(blocks, containers)
    ]
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, find_source_side(terminal_capacities, edges)
        )
        if is_content
    )


def _select_html(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "CAST(url AS string) AS url",
        "coalesce(CAST(html AS string), '') AS text",
    )


def _extract_features(block: Block) -> list[float]:
    text, tag = block.text, block.element.tag
    return [
        1.0,
        math.log(min(max(text.count(" ") + 1, len(text) / 12), 100)),
        block.linked_characters / len(text),
        float(text[-1] in '.!?。…"”'),
        float(tag in HEADING_TAGS),
        float(tag == "h1"),
        float(
            len(text) <= _SHORT_BLOCK_CHARS
            and bool(BOILERPLATE_PHRASE_PATTERN.search(text.lower()))
        ),
    ]


def _compute_content_log_odds(
    weights: Sequence[float], block: Block, place: PageRegion
) -> float:
    if place is PageRegion.UNLIKELY and block.element.tag == "h1":
        # The title often appears just before the content container.
        place = PageRegion.LIKELY
    return REGION_LOG_ODDS[place] + sum(
        w * x for w, x in zip(weights, _extract_features(block))
    )


def _build_block_edges(
    blocks: Sequence[Block], containers: Mapping[Element, Element]
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to its predecessor in the page, container and parent.

    Container and parent edges skip over ads, keeping the text on either side connected.
    """
    last_in_container, last_in_parent = {}, {}
    for index, block in enumerate(blocks):
        container = containers[block.element]
        parent = block.element.parent
        if index:
            yield index - 1, index, ADJACENT_COST
        if container in last_in_container:
            yield last_in_container[container], index, SAME_CONTAINER_COST
        if parent in last_in_parent:
            yield last_in_parent[parent], index, SAME_PARENT_COST
        last_in_container[container] = last_in_parent[parent] = index


def _extract_training_blocks(batch: pa.RecordBatch) -> list:
    rows = []
    for page_id, html in zip(batch["page_id"].to_pylist(), batch["text"].to_pylist()):
        blocks, elements = parse_page(html)
        for index, region in enumerate(
            classify_regions(blocks, elements, find_containers(elements))
        ):
            if region in _REGION_LABELS:
                rows.append(
                    (
                        page_id,
                        index,
                        _extract_features(blocks[index]),
                        _REGION_LABELS[region],
                    )
                )
    return [[row[column] for row in rows] for column in range(4)]


def _extract_text_batch(batch: pa.RecordBatch, weights: Sequence[float]) -> tuple:
    texts = [
        extract_text_from_html(html, weights) for html in batch["text"].to_pylist()
    ]
    return batch["page_id"], batch["url"], texts
