"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Text is split on ASCII whitespace and A to Z are lowercased. Each text gets one end token, which also serves as
the context of its first word. Tokens are identified by 63-bit fingerprints. The filter is sharded by
fingerprint bucket and grows with the corpus. Unigram shards also store exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.llm.batches import (
    Columns,
    as_bytes,
    rows_to_columns,
    find_sorted,
    map_chunks,
    map_cogroups,
    map_groups,
)
from pairloom.llm.bloom import LEVEL_COUNTS, build_filter, probe_levels
from pairloom.llm.corpus import (
    select_id_and_text,
    measure,
    choose_partition_count,
    store,
)
from pairloom.llm.exchange import (
    BLOCK_BYTES,
    MESSAGE,
    REPLY,
    FingerprintBuckets,
    decode_replies,
    group_by_partition_id,
    partition_into_blocks,
    sum_by_key,
)
from pairloom.llm.words import (
    GOLDEN_GAMMA,
    Tokens,
    combine,
    make_lowercase_table,
    split_words,
)
from pairloom.plans.groups import explode_range
from pairloom.plans.scratch import ScratchTables

_END_TOKEN = GOLDEN_GAMMA
# This bit is clear in unigram keys and set in higher-order n-gram keys, so unigrams sort first.
_HIGHER_ORDER_FLAG = np.uint64(1 << 63)
# Target bytes of training text per shard, for both unigram and higher-order shards.
_SHARD_TEXT_BYTES = 2 * BLOCK_BYTES
# Higher-order keys are truncated to this type within a shard. Collisions are far rarer than filter false positives.
_SHORT_KEY_DTYPE = np.dtype(np.uint32)

_SHARD_SCHEMA = "bucket int, cells binary, words binary, counts binary, tokens long, vocabulary long, size long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# The result of a unigram lookup. Higher-order lookups return only the filter level.
_UNIGRAM_REPLY_DTYPE = np.dtype([("level", "u1"), ("count", "<i8")])


class Smoothing(NamedTuple):
    """Smoothing parameters for converting counts to probabilities.

    Unigrams use additive smoothing with pseudocount ``added``. A higher-order n-gram's relative frequency is
    interpolated with the next lower-order estimate, with weight ``trust * c / (c + prior)`` for context count ``c``.
    """

    added: float = 0.1
    trust: float = 0.5
    prior: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its materialized ``shards``, their size in bytes, and the total and distinct token counts."""

    shards: DataFrame
    shards_per_kind: int
    order: int
    tokens: int
    vocabulary: int
    size: int

    @staticmethod
    def train(
        docs: DataFrame, order: int = 2, bits_per_entry: int = 12
    ) -> LanguageModel:
        """Train a model on all n-grams of up to ``order`` tokens in the ``text`` column, without pruning rare ones.

        Null text is treated as empty and still gets an end token. Duplicate rows are each counted. With empty
        input the only possible token is the unknown token, so every text has probability 1.
        """
        if min(order, bits_per_entry) < 1:
            raise ValueError(
                f"order and bits_per_entry must be positive, not {order} and {bits_per_entry}"
            )
        docs = select_id_and_text(docs).select("text")
        layout = _ShardLayout(
            choose_partition_count(
                docs.sparkSession, measure(docs).text_bytes, _SHARD_TEXT_BYTES
            ),
            np.int32,
        )

        def count_ngrams(chunk: pa.RecordBatch) -> Columns:
            return layout.post(
                *np.unique(_ngram_keys(_tokenize(chunk), order), return_counts=True)
            )

        def build_shard(messages: pa.Table) -> Columns:
            bucket = messages["bucket"][0].as_py()
            keys, counts, _ = sum_by_key(
                *layout.buckets(layout.holds_words(bucket)).receive(messages)
            )
            unigram_slice = slice(None if layout.holds_words(bucket) else 0)
            unigram_counts = counts[unigram_slice].astype(
                np.min_scalar_type(counts.max())
            )
            arrays = [
                build_filter(keys, counts, bits_per_entry),
                keys[unigram_slice],
                unigram_counts,
            ]
            totals = [
                counts[unigram_slice].sum(),
                len(unigram_counts),
                sum(array.nbytes for array in arrays),
            ]
            return rows_to_columns(
                [(bucket, *[array.tobytes() for array in arrays], *totals)]
            )

        messages = map_chunks(docs, count_ngrams, MESSAGE, chunk_bytes=BLOCK_BYTES)
        shards = store(
            map_groups(
                group_by_partition_id(messages, "bucket"), build_shard, _SHARD_SCHEMA
            ),
            ScratchTables(),
        )
        totals = shards.agg(
            *[
                F.coalesce(F.sum(name), F.lit(0))
                for name in ("tokens", "vocabulary", "size")
            ]
        ).first()
        return LanguageModel(
            shards.select("bucket", "cells", "words", "counts"),
            layout.per_kind,
            order,
            *totals,
        )

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        max_broadcast_bytes: int = 256 << 20,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

        ``score`` is the n-gram model's score, using only the filter. ``base_score`` uses exact unigram counts.
        A model of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. For a larger model the n-grams
        are shuffled to the shards instead, with identical results. The output is materialized in both cases.

        Null text is scored as empty. Every row is scored, including those with a null or duplicate id. Other
        columns are ignored.
        """
        scorer = _Scorer(
            _ShardLayout(self.shards_per_kind, np.bool_),
            self.order,
            self.tokens,
            self.vocabulary,
            smoothing,
        )
        score_fn = (
            _score_by_broadcast
            if self.size <= max_broadcast_bytes
            else _score_by_shuffle
        )
        return score_fn(select_id_and_text(docs), self.shards, scorer)


class _ShardLayout(NamedTuple):
    """A layout of ``per_kind`` unigram shards followed by as many higher-order shards, and their message value type."""

    per_kind: int
    value_type: type

    def holds_words(self, bucket: np.ndarray | int) -> np.ndarray | bool:
        """Return whether ``bucket`` is a unigram shard."""
        return bucket < self.per_kind

    def buckets(self, of_words: bool = True) -> FingerprintBuckets:
        """Return the shards' key ranges, with full keys for unigrams or truncated keys for higher-order n-grams."""
        return FingerprintBuckets(
            2 * self.per_kind,
            self.value_type,
            8 if of_words else _SHORT_KEY_DTYPE.itemsize,
        )

    def post(self, keys: np.ndarray, values: np.ndarray, block: int = 0) -> Columns:
        """Encode sorted unigram and higher-order keys and their values as ``MESSAGE`` rows."""
        split_index = np.searchsorted(keys, _HIGHER_ORDER_FLAG)
        unigram_messages = self.buckets().post(
            keys[:split_index], values[:split_index], block
        )
        higher_order_messages = self.buckets(of_words=False).post(
            keys[split_index:], values[split_index:], block
        )
        return [
            pa.chunked_array(columns)
            for columns in zip(unigram_messages, higher_order_messages)
        ]


class _Scorer(NamedTuple):
    """The model metadata and scoring logic that tasks need in addition to the shards."""

    layout: _ShardLayout
    order: int
    tokens: int
    vocabulary: int
    smoothing: Smoothing

    def questions(
        self, docs: pa.RecordBatch | pa.Table
    ) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return the tokens, the distinct n-gram keys, and per order the index of the key ending at each token."""
        tokens = _tokenize(docs)
        keys, key_indices = np.unique(
            _ngram_keys(tokens, self.order), return_inverse=True
        )
        return tokens, keys, key_indices.reshape(self.order, -1)

    def scores(
        self,
        tokens: Tokens,
        key_indices: np.ndarray,
        levels: np.ndarray,
        unigram_counts: np.ndarray,
    ) -> Columns:
        """Compute the ``_SCORES_SCHEMA`` columns after ``doc_id`` from n-gram filter levels and exact unigram counts."""
        pseudocount, max_weight, prior = self.smoothing
        smoothed_total = self.tokens + pseudocount * (self.vocabulary + 1)
        exact_counts = unigram_counts[key_indices[0]]
        estimated_counts = LEVEL_COUNTS[levels]
        counts = estimated_counts[key_indices[0]]
        end_token_count = counts[-1]
        probs = (counts + pseudocount) / smoothed_total
        for ngram_indices in key_indices[1:]:
            context_counts = _lag_within_text(tokens, counts, end_token_count)
            # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects most false positives.
            counts = np.minimum(
                estimated_counts[ngram_indices], np.minimum(counts, context_counts)
            )
            probs += (
                max_weight
                * (counts - context_counts * probs)
                / np.maximum(context_counts + prior, 1)
            )
        base_scores = tokens.per_text(
            np.log10((exact_counts + pseudocount) / smoothed_total)
        )
        n_known = tokens.per_text(exact_counts > 0).astype(np.int64)
        return [
            tokens.lengths,
            n_known,
            base_scores,
            tokens.per_text(np.log10(np.minimum(probs, 1))),
        ]


def _score_by_broadcast(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    broadcasts = {
        bucket: sc.broadcast(_decode_shard(*buffers))
        for bucket, *buffers in shards.toLocalIterator()
    }

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, keys, key_indices = scorer.questions(chunk)
        buckets, bounds = scorer.layout.buckets().split(keys)
        queried_shards = [
            broadcasts[bucket].value if bucket in broadcasts else _decode_shard()
            for bucket in buckets.tolist()
        ]
        lookup_keys = np.where(
            keys < _HIGHER_ORDER_FLAG, keys, keys.astype(_SHORT_KEY_DTYPE)
        )
        levels = probe_levels(
            [cells for cells, _, _ in queried_shards], lookup_keys, bounds
        )
        unigram_shards = queried_shards[: scorer.layout.holds_words(buckets).sum()]
        unigram_counts = np.concatenate(
            list(
                map(
                    _lookup_unigram_counts, unigram_shards, np.split(keys, bounds[1:-1])
                )
            )
        )
        return [
            chunk["doc_id"],
            *scorer.scores(tokens, key_indices, levels, unigram_counts),
        ]

    try:
        return store(map_chunks(docs, score_chunk, _SCORES_SCHEMA), ScratchTables())
    finally:
        for broadcast in broadcasts.values():
            broadcast.destroy()


def _score_by_shuffle(docs: DataFrame, shards: DataFrame, scorer: _Scorer) -> DataFrame:
    layout = scorer.layout

    def build_requests(block: pa.Table) -> Columns:
        _, keys, _ = scorer.questions(block)
        return layout.post(keys, np.zeros(len(keys), bool), block["block"][0].as_py())

    def lookup_ngrams(messages: pa.Table, shard_rows: pa.Table) -> Columns:
        is_unigram = layout.holds_words(messages["bucket"][0].as_py())
        keys, _ = layout.buckets(is_unigram).receive(messages)
        shard = _decode_shard(
            *[
                buffer
                for name in ("cells", "words", "counts")
                for buffer in shard_rows[name].to_pylist()
            ]
        )
        levels = probe_levels(shard[:1], keys, np.array([0, len(keys)]))
        results = (
            np.rec.fromarrays(
                [levels, _lookup_unigram_counts(shard, keys)], _UNIGRAM_REPLY_DTYPE
            )
            if is_unigram
            else levels
        )
        return layout.buckets(is_unigram).reply(messages, results)

    def score_block(block: pa.Table, replies: pa.Table) -> Columns:
        tokens, _, key_indices = scorer.questions(block)
        is_unigram = layout.holds_words(replies["bucket"].to_numpy())
        unigram_replies = decode_replies(
            replies.filter(is_unigram), _UNIGRAM_REPLY_DTYPE
        )
        levels = np.concatenate(
            [
                unigram_replies["level"],
                decode_replies(replies.filter(~is_unigram), np.uint8),
            ]
        )
        return [
            block["doc_id"],
            *scorer.scores(tokens, key_indices, levels, unigram_replies["count"]),
            block["copies"],
        ]

    blocks, _ = partition_into_blocks(docs)
    requests = group_by_partition_id(
        map_groups(blocks, build_requests, MESSAGE), "bucket"
    )
    replies = map_cogroups(
        requests, group_by_partition_id(shards, "bucket"), lookup_ngrams, REPLY
    )
    scores = map_cogroups(
        blocks,
        group_by_partition_id(replies, "block"),
        score_block,
        f"{_SCORES_SCHEMA}, copies long",
    )
    return store(
        explode_range(scores, F.col("copies"), "copy").drop("copies", "copy"),
        ScratchTables(),
    )


def _decode_shard(
    cells: bytes = bytes(8), words: bytes = b"", counts: bytes = b""
) -> tuple[np.ndarray, ...]:
    """Decode a shard's filter, sorted unigram keys and minimum-width counts. The defaults give an empty shard."""
    count_width = 8 * len(counts) // len(words) if words else 1
    return (
        np.frombuffer(cells, np.uint64),
        np.frombuffer(words, np.uint64),
        np.frombuffer(counts, f"u{count_width}"),
    )


def _lookup_unigram_counts(
    shard: tuple[np.ndarray, ...], keys: np.ndarray
) -> np.ndarray:
    """Return the exact count of each unigram key, or 0 if it is not in the shard."""
    _, unigram_keys, counts = shard
    found, indices = find_sorted(unigram_keys, keys)
    result = np.zeros(len(keys), np.int64)
    result[found] = counts[indices[found]]
    return result


def _tokenize(docs: pa.RecordBatch | pa.Table) -> Tokens:
    return split_words(as_bytes(docs["text"]), make_lowercase_table()).padded(
        _END_TOKEN, 0, 1
    )


def _ngram_keys(tokens: Tokens, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, concatenated for n from 1 to ``order``."""
    keys = [tokens.keys & ~_HIGHER_ORDER_FLAG]
    for length in range(2, order + 1):
        keys.append(
            combine(_lag_within_text(tokens, keys[-1], np.uint64(length)), tokens.keys)
            | _HIGHER_ORDER_FLAG
        )
    return np.concatenate(keys)


def _lag_within_text(
    tokens: Tokens, values: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    """Return the previous token's value for each token, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[tokens.bounds[:-1]] = fill_value
    return shifted
