"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Every document is split into overlapping *reference blocks*, and every word n-gram of every block is indexed. A block
that shares no n-gram with a document cannot contribute a factor of n or more words, so parsing the document
against only the blocks found in the index gives the same result as parsing it against all earlier blocks.

The index links each n-gram occurrence to a nearby predecessor rather than to the first occurrence. A passage shared
by a third of the corpus therefore forms a chain of references, which avoids skew towards any single block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.batches import (
    Columns,
    as_bytes,
    rows_to_columns,
    lengths_to_offsets,
    find_sorted,
    map_chunks,
    map_groups,
    positions_within_runs,
)
from pairloom.llm.corpus import (
    select_id_and_text,
    measure,
    choose_partition_count,
    store,
)
from pairloom.llm.exchange import (
    BLOCK_BYTES,
    MESSAGE,
    FingerprintBuckets,
    group_by_partition_id,
)
from pairloom.llm.words import Tokens, split_words
from pairloom.plans.groups import join_groups
from pairloom.plans.scratch import ScratchTables

_HOLDER = np.dtype([("doc_id", "<i8"), ("block", "<i4")])
_WANTED = "doc_id long, source_id long, source_block int"
_PASSAGE = "doc_id long, source_id long, source_start long, passage binary"
_FACTOR = "struct<start: long, end: long, source_id: long, source_start: long>"
_PARSED = (
    f"doc_id long, n_words long, n_removed long, spans array<{_FACTOR}>, text string"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 128
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalization. Matching uses the
    original input. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by spaces as
    ``text``, and the duplicate ``spans``: end-exclusive word offsets, with the id and offset of a matching earlier
    document. Spans may overlap. The reported source document can depend on the partitioning, but the removed words
    depend on neither the partitioning nor ``block_words``.

    Null text has no words. Rows with the same id are not deduplicated against each other, nor is a text against
    itself. Rows with a null id are dropped, and other columns are ignored.
    """
    if min(min_words, block_words) < 1:
        raise ValueError(
            f"min_words and block_words must be positive, not {min_words} and {block_words}"
        )
    docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    block_requests = store(
        _find_source_blocks(docs, min_words, block_words), ScratchTables()
    )
    # Both collected arrays are bounded by one document's n-gram count: an n-gram has one predecessor and two successors.
    requests_by_source = block_requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.sort_array(
            F.collect_list(F.struct(block_requests.doc_id, "source_block"))
        ).alias("orders")
    )
    sources = join_groups(docs, requests_by_source, ["doc_id"])
    passages = map_chunks(
        sources, partial(_extract_passages, min_words, block_words), _PASSAGE
    )
    # Duplicate source rows produce identical passages, so deduplicate them with collect_set.
    references = passages.groupBy("doc_id").agg(
        F.sort_array(
            F.collect_set(F.struct("source_id", "source_start", "passage"))
        ).alias("references")
    )
    return map_chunks(
        join_groups(docs, references, ["doc_id"], "left"),
        partial(_parse_chunk, min_words),
        _PARSED,
    )


def _find_source_blocks(docs: DataFrame, min_words: int, block_words: int) -> DataFrame:
    """For each document, find blocks of earlier documents that together cover all of its duplicate n-grams."""
    buckets = FingerprintBuckets(
        choose_partition_count(
            docs.sparkSession, measure(docs).text_bytes, BLOCK_BYTES
        ),
        _HOLDER,
        key_bytes=6,
    )

    def index_chunk(chunk: pa.RecordBatch) -> Columns:
        ngrams = split_words(as_bytes(chunk["text"])).ngrams(min_words)
        occurrences = np.empty(len(ngrams.keys), _HOLDER)
        occurrences["doc_id"] = np.repeat(chunk["doc_id"].to_numpy(), ngrams.lengths)
        occurrences["block"] = positions_within_runs(ngrams.lengths) // block_words
        keys, first_occurrences, block_requests = _link_predecessors(
            ngrams.keys, occurrences
        )
        # Shuffle only each n-gram's first occurrence in the chunk. Block requests for the rest share the same shuffle.
        messages = pa.table(
            buckets.post(keys, first_occurrences),
            ["bucket", "block", "keys", "payload"],
        )
        block_requests = block_requests.append_column(
            "bucket", pa.array(block_requests["doc_id"].to_numpy() % buckets.size)
        )
        return pa.concat_tables(
            [messages, block_requests], promote_options="default"
        ).columns

    def resolve_bucket(rows: pa.Table) -> Columns:
        _, _, block_requests = _link_predecessors(
            *buckets.receive(rows.filter(rows["keys"].is_valid()))
        )
        return pa.concat_tables(
            [block_requests, rows.select(block_requests.column_names).drop_null()]
        ).columns

    # Sort so that a retried task produces the same chunks, as other tasks may have read part of its first attempt.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    indexed = map_chunks(
        sorted_docs, index_chunk, f"{MESSAGE}, {_WANTED}", chunk_bytes=BLOCK_BYTES
    )
    return map_groups(
        group_by_partition_id(indexed, "bucket"), resolve_bucket, _WANTED
    ).distinct()


def _link_predecessors(
    keys: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the sorted distinct keys, their first occurrences, and links from later occurrences to predecessors."""
    order = np.argsort(keys)
    keys = keys[order]
    is_duplicate = np.zeros(len(keys) + 1, bool)
    is_duplicate[1:-1] = keys[1:] == keys[:-1]
    tied = np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])
    order[tied] = order[tied][
        np.lexsort((order[tied], occurrences["doc_id"][order[tied]], keys[tied]))
    ]
    later = occurrences.take(order[is_duplicate[:-1]])
    earlier = occurrences.take(order[is_duplicate[1:]])
    block_requests = pa.table(
        {
            "doc_id": later["doc_id"],
            "source_id": earlier["doc_id"],
            "source_block": earlier["block"],
        }
    )
    block_requests = block_requests.filter(later["doc_id"] != earlier["doc_id"])
    is_first = ~is_duplicate[:-1]
    return (
        keys[is_first],
        occurrences.take(order[is_first]),
        block_requests.group_by(block_requests.column_names, False).aggregate([]),
    )


def _extract_passages(
    min_words: int, block_words: int, sources: pa.RecordBatch
) -> Columns:
    """Extract the text of the blocks each document requested, merging adjacent blocks into one passage."""
    passages = []
    for source_id, text, block_requests in zip(
        sources["doc_id"].to_pylist(), as_bytes(sources["text"]), sources["orders"]
    ):
        words = text.split()
        requester_ids, blocks = (
            column.to_numpy().astype(np.int64)
            for column in block_requests.values.flatten()
        )
        run_ends = np.flatnonzero(
            (requester_ids[1:] != requester_ids[:-1]) | (np.diff(blocks) != 1)
        )
        for first, last in zip([0, *run_ends + 1], [*run_ends, -1]):
            start = blocks[first] * block_words
            end = (blocks[last] + 1) * block_words + min_words - 1
            passages.append(
                (requester_ids[first], source_id, start, b" ".join(words[start:end]))
            )
    return rows_to_columns(passages)


def _parse_chunk(min_words: int, chunk: pa.RecordBatch) -> Columns:
    texts = as_bytes(chunk["text"])
    references = chunk["references"].flatten()
    passage_offsets = lengths_to_offsets(
        pc.list_value_length(chunk["references"]).fill_null(0).to_numpy()
    )
    source_ids, source_starts = (
        references.field(name).to_pylist() for name in ("source_id", "source_start")
    )
    targets = _WindowedTexts(
        split_words(
            [text if n else b"" for text, n in zip(texts, np.diff(passage_offsets))]
        ),
        min_words,
    )
    passages = _WindowedTexts(
        split_words(as_bytes(references.field("passage"))), min_words
    )

    rows = []
    for row_index, (doc_id, text) in enumerate(zip(chunk["doc_id"].to_pylist(), texts)):
        kept_words = words = text.split()
        spans = []
        if passage_range := range(
            passage_offsets[row_index], passage_offsets[row_index + 1]
        ):
            keep_mask = np.ones(len(words), bool)
            for start, end, passage_index, offset in targets.factors(
                row_index, passages, passage_range
            ):
                spans.append(
                    (
                        start,
                        end,
                        source_ids[passage_index],
                        source_starts[passage_index] + offset,
                    )
                )
                keep_mask[start:end] = False
            kept_words = list(compress(words, keep_mask.tolist()))
        rows.append(
            (
                doc_id,
                len(words),
                len(words) - len(kept_words),
                spans,
                b" ".join(kept_words).decode(errors="replace"),
            )
        )
    return rows_to_columns(rows)


class _WindowedTexts:
    """A batch of tokenized texts with their n-gram fingerprints."""

    def __init__(self, words: Tokens, size: int) -> None:
        self.words = words
        self.size = size
        self.windows = words.ngrams(size)

    def factors(
        self, text_index: int, passages: _WindowedTexts, passage_range: range
    ) -> Iterator[tuple[int, int, int, int]]:
        """Greedily factorize a text, yielding (start, end, passage index, offset) for matches of ``size`` or more words."""
        words = self.words.keys[self.words.of(text_index)]
        ngrams = self.windows.keys[self.windows.of(text_index)]
        ngram_start, ngram_end = passages.windows.bounds[
            [passage_range.start, passage_range.stop]
        ]
        order = ngram_start + np.argsort(
            passages.windows.keys[ngram_start:ngram_end], kind="stable"
        )
        sorted_keys = passages.windows.keys[order]
        found, positions = find_sorted(sorted_keys, ngrams)
        starts, cursor = np.flatnonzero(found), 0
        while cursor < len(starts):
            start = int(starts[cursor])
            candidates = order[
                positions[start] : np.searchsorted(sorted_keys, ngrams[start], "right")
            ]
            length, passage_index, offset = passages.longest_match(
                words[start:], candidates
            )
            if length >= self.size:
                yield start, start + length, passage_index, offset
                # A purely greedy parse would resume at the factor's end and miss a match that straddles it.
                cursor = max(
                    cursor + 1, np.searchsorted(starts, start + length, "right") - 1
                )
            else:
                cursor += 1

    def longest_match(
        self, words: np.ndarray, candidates: np.ndarray
    ) -> tuple[int, int, int]:
        """Return (length, text index, offset) of the longest prefix of ``words`` that starts at a candidate n-gram."""
        text_indices = np.searchsorted(self.windows.bounds, candidates, "right") - 1
        offsets = candidates - self.windows.bounds[text_indices]
        starts = self.words.bounds[text_indices] + offsets
        ends = self.words.bounds[text_indices + 1]
        active = np.arange(len(candidates))
        match_length = 0
        while True:
            lookahead = words[
                match_length : match_length + max(16, 4096 // len(active))
            ]
            positions = starts[active, None] + match_length + np.arange(len(lookahead))
            is_equal = (self.words.keys.take(positions, mode="clip") == lookahead) & (
                positions < ends[active, None]
            )
            lengths = np.logical_and.accumulate(is_equal, axis=1).sum(1)
            longest = int(lengths.max())
            active = active[lengths == longest]
            match_length = match_length + longest
            if longest < len(lookahead) or match_length == len(words):
                return (
                    match_length,
                    int(text_indices[active[0]]),
                    int(offsets[active[0]]),
                )
