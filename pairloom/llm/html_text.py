"""Main text extraction from web pages, using two-pass rule-based block classification (after Pomikálek, 2011).

The first pass is context-free and classifies blocks by length, stop-word density and link density. The second
labels the undecided blocks from their nearest decided neighbours. Markup determines the candidate blocks: elements
marked as boilerplate are excluded, and if the page marks an article, only the blocks inside it are considered.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.batches import Columns, as_bytes, map_chunks
from pairloom.llm.html_blocks import TextBlock, extract_blocks
from pairloom.llm.stop_words import STOP_WORDS

GOOD = "good"
LIKELY = "likely"
SHORT = "short"
BAD = "bad"


class BlockThresholds(NamedTuple):
    """Thresholds for the first pass. Lengths are in characters and densities are fractions of a block."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and the retained blocks are joined
    with newlines in document order. Malformed or truncated markup is parsed on a best-effort basis. Null or empty
    pages, and pages without main text, produce an empty string. Every row is returned, even with a null or
    duplicate id, and other columns are ignored. No shuffle is required.
    """

    def extract(chunk: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html.decode(errors="replace"), rules)
            for html in as_bytes(chunk["html"])
        ]
        return [chunk["page_id"], chunk["url"], texts]

    pages = pages.selectExpr(
        "cast(page_id AS long)", "cast(url AS string)", "cast(html AS string)"
    )
    texts = map_chunks(
        pages, extract, "page_id long, url string, text string", by="html"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    blocks = [block for block in blocks if block.in_article] or blocks
    labels = reclassify_by_context(
        blocks, [classify_block(block, rules) for block in blocks]
    )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: TextBlock, rules: BlockThresholds) -> str:
    """Classify a block without context (first pass).

    Article text is not rejected for lacking stop words, since it may be a table, code or another language.
    """
    if block.link_density > (
        rules.max_article_link_density if block.in_article else rules.max_link_density
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().replace(".", " ").replace(",", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return LIKELY if stop_density >= rules.low_stop_density or block.in_article else BAD


def reclassify_by_context(
    blocks: Sequence[TextBlock], labels: Sequence[str]
) -> list[str]:
    """Resolve every label to ``GOOD`` or ``BAD`` from the neighbouring blocks (second pass).

    A ``LIKELY`` block needs a good neighbour on at least one side, and a ``SHORT`` block on both. A short heading
    only needs one after it, and a short article block without links needs one on either side. Article boundaries
    count as good and page boundaries as bad.
    """
    boundary_label = GOOD if blocks and blocks[0].in_article else BAD
    # If the first pass found no good blocks, fall back to accepting the likely ones.
    no_good_blocks = GOOD not in labels
    labels = [
        (
            (GOOD if GOOD in neighbors or no_good_blocks else BAD)
            if label == LIKELY
            else label
        )
        for label, neighbors in zip(
            labels, _nearest_decided_labels(labels, boundary_label)
        )
    ]

    def should_keep(block: TextBlock, prev_label: str, next_label: str) -> bool:
        if block.in_article and not block.link_density:
            return GOOD in (prev_label, next_label)
        return next_label == GOOD and (prev_label == GOOD or block.is_heading)

    return [
        (GOOD if should_keep(block, *neighbors) else BAD) if label == SHORT else label
        for block, label, neighbors in zip(
            blocks, labels, _nearest_decided_labels(labels, boundary_label)
        )
    ]


def _nearest_decided_labels(
    labels: Sequence[str], default: str
) -> list[tuple[str, str]]:
    """Return the nearest ``GOOD`` or ``BAD`` label before and after each block, or ``default`` if there is none."""

    def preceding_labels(ordered: Sequence[str]) -> list[str]:
        return list(
            accumulate(
                ordered,
                lambda acc, label: label if label in (GOOD, BAD) else acc,
                initial=default,
            )
        )[:-1]

    return list(zip(preceding_labels(labels), reversed(preceding_labels(labels[::-1]))))
