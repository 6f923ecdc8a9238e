"""Licence detection by matching texts against templates with the Dice coefficient of word bigrams.

Texts are normalised to lowercase ASCII letters and digits, so case, punctuation, line breaks and comment markers
are ignored. A licence is usually a small part of a text, so templates are compared with *passages*: contiguous
spans of words, up to the whole text. For a passage with ``a`` bigrams and a template with ``b``, sharing ``c``, Dice is
``2c / (a + b)``. It reaches a threshold ``t`` only if ``c >= b * t / (2 - t)`` and ``a <= b * (2 - t) / t``. These two
size bounds prune nearly all templates and passages before any comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.batches import Columns, as_bytes, find_sorted, map_chunks
from pairloom.llm.corpus import select_id_and_text
from pairloom.llm.license_templates import TEMPLATES
from pairloom.llm.words import Tokens, make_lowercase_table, split_words

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_NORMALIZATION_TABLE = make_lowercase_table(
    bytes(code for code in range(256) if not bytes([code]).isalnum())
)
# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    b"acknowledgement": b"acknowledgment",
    b"licence": b"license",
    b"licenced": b"licensed",
}

_MATCH_SCHEMA = "struct<license: string, dice: double, start: long, end: long>"
_EPSILON = 1e-9


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``matches``, and the best match's ``license`` and ``dice`` (null if none).

    ``templates`` holds (licence name, text) pairs; each text needs at least two words. A match is a passage whose Dice
    coefficient with a template, over bigram multisets, is at least ``threshold``. It has ``license``, ``dice``, and
    ``start`` and exclusive ``end`` offsets in code points. Matches do not overlap and are sorted best first: by matched
    minus unmatched bigrams, then by position, then by template order.

    Null or empty text has no matches. Every row is scanned, including those with a null or duplicate id. Other
    columns are ignored. No shuffle is needed.
    """
    matcher = _TemplateMatcher(templates, threshold)

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        return [chunk["doc_id"], list(matcher.scan(as_bytes(chunk["text"])))]

    matches_df = map_chunks(
        select_id_and_text(docs),
        scan_chunk,
        f"doc_id long, matches array<{_MATCH_SCHEMA}>",
    )
    best_match = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _extract_bigrams(texts: Sequence[bytes]) -> Tokens:
    words = split_words(texts, _NORMALIZATION_TABLE)
    for variant, canonical in zip(
        split_words(list(_SPELLING_VARIANTS)).keys,
        split_words(list(_SPELLING_VARIANTS.values())).keys,
    ):
        words.keys[words.keys == variant] = canonical
    return words.ngrams(2)


class _TemplateMatcher:
    """Matches texts against templates, indexed as a bigram-by-template count matrix over their combined vocabulary."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        bigrams = _extract_bigrams([text.encode() for _, text in templates])
        if not 0 < threshold <= 1 or not bigrams.lengths.all():
            raise ValueError(
                f"every template needs two words and the threshold must be in (0, 1], not {threshold}"
            )
        self.names = [name for name, _ in templates]
        self.threshold = threshold
        self.sizes = bigrams.lengths
        self.vocabulary, term_ids = np.unique(bigrams.keys, return_inverse=True)
        self.counts = np.zeros((len(self.vocabulary), len(templates)), np.int16)
        np.add.at(self.counts, (term_ids, bigrams.owners()), 1)
        self.least_common = np.ceil(
            self.sizes * threshold / (2 - threshold) - _EPSILON
        ).astype(np.int64)
        self.longest_passage = np.floor(
            self.sizes * (2 - threshold) / threshold + _EPSILON
        ).astype(np.int64)

    def scan(self, texts: Sequence[bytes]) -> Iterator[list[tuple]]:
        """Yield the list of matches for each text."""
        bigrams = _extract_bigrams(texts)
        found, term_ids = find_sorted(self.vocabulary, bigrams.keys)
        positions = np.flatnonzero(found)
        term_ids = term_ids[positions]
        bounds = np.searchsorted(positions, bigrams.bounds)
        for text_index, text in enumerate(texts):
            span = slice(bounds[text_index], bounds[text_index + 1])
            passages = (
                self._passages(
                    positions[span] - bigrams.bounds[text_index], term_ids[span]
                )
                if span.start < span.stop
                else []
            )
            yield self._choose(text, passages) if passages else []

    def _passages(self, positions: np.ndarray, term_ids: np.ndarray) -> list[tuple]:
        """Find the matching passages of a text, given the positions and ids of its in-vocabulary bigrams."""
        unique_ids, term_counts = np.unique(term_ids, return_counts=True)
        overlaps = np.minimum(self.counts[unique_ids], term_counts[:, None]).sum(0)
        passages = []
        for template_index in np.flatnonzero(overlaps >= self.least_common).tolist():
            in_template = self.counts[term_ids, template_index] > 0
            passages += self._compare(
                template_index, positions[in_template], term_ids[in_template]
            )
        return passages

    def _compare(
        self, template_index: int, positions: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best match from each candidate start as (cost, first word, template index, last word, Dice)."""
        template_size = int(self.sizes[template_index])
        indices = np.arange(len(positions))
        stops = np.searchsorted(
            positions, positions + self.longest_passage[template_index]
        )
        starts = np.flatnonzero(stops - indices >= self.least_common[template_index])
        if not len(starts):
            return
        # Multiset intersection: a bigram that occurs n times in the template counts toward the overlap unless its
        # n-th previous occurrence is also in the passage.
        order = np.argsort(term_ids, kind="stable")
        lookback = indices - self.counts[term_ids[order], template_index]
        nth_previous = np.full(len(term_ids), -1)
        nth_previous[order] = np.where(
            lookback >= np.searchsorted(term_ids[order], term_ids[order]),
            order.take(lookback, mode="clip"),
            -1,
        )
        for start in starts.tolist():
            overlaps = np.cumsum(nth_previous[start : stops[start]] < start)
            lengths = positions[start : stops[start]] - positions[start] + 1
            dice = 2 * overlaps / (lengths + template_size)
            if dice[best := dice.argmax()] >= self.threshold - _EPSILON:
                cost = lengths[best] + template_size - 4 * overlaps[best]
                yield cost, positions[start], template_index, positions[
                    start
                ] + lengths[best], dice[best]

    def _choose(self, text: bytes, passages: list[tuple]) -> list[tuple]:
        """Greedily select the best non-overlapping passages and return them with offsets into the original text."""
        word_spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        covered = np.zeros(len(word_spans), bool)
        matches = []
        for _, first, template_index, last, dice in sorted(passages):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                matches.append(
                    (
                        self.names[template_index],
                        dice,
                        word_spans[first][0],
                        word_spans[last][1],
                    )
                )
        return matches
