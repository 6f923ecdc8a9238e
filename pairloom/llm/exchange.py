"""Corpus-wide grouping by fingerprint, with map-side aggregation.

A corpus has about one n-gram per word, so one row per n-gram would shuffle several times the corpus size. Instead,
each task pre-aggregates the fingerprints of a *block* of text and emits one row, a *message*, per *bucket* of the
fingerprint range. A passage shared by a third of the documents therefore costs only one entry per block.
With more buckets than entries per block, this degrades to an ordinary shuffle of one row per entry.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pairloom.llm.batches import (
    Columns,
    unpack_binary_array,
    find_run_offsets,
    pack_binary_array,
)
from pairloom.llm.corpus import CorpusSize, choose_partition_count
from pairloom.plans.settings import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# Per-row overhead on top of the text size, which also caps the number of rows per block.
_ROW_BYTES = 16

MESSAGE = "bucket int, block int, keys binary, payload binary"
REPLY = "bucket int, block int, payload binary"


class FingerprintBuckets(NamedTuple):
    """Range partitioning of fingerprints into ``size`` equal buckets, each fingerprint carrying a ``value_type`` value.

    Within a bucket, a fingerprint is identified by its ``key_bytes`` least significant bytes.
    """

    size: int
    value_type: np.dtype | type
    key_bytes: int = 8

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and boundary offsets of the buckets that the sorted fingerprints fall into."""
        buckets = (keys >> np.uint64(32)) * np.uint64(self.size) >> np.uint64(32)
        offsets = find_run_offsets(buckets)
        return buckets[offsets[:-1]].astype(np.int64), offsets

    def post(self, keys: np.ndarray, values: np.ndarray, block: int = 0) -> Columns:
        """Encode sorted fingerprints and their values as ``MESSAGE`` rows, one per non-empty bucket."""
        buckets, offsets = self.split(keys)
        truncated_keys = (
            keys.astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, : self.key_bytes]
        )
        payloads = pack_binary_array(
            values.astype(self.value_type, copy=False), offsets
        )
        return [
            buckets,
            np.full(len(buckets), block),
            pack_binary_array(truncated_keys, offsets),
            payloads,
        ]

    def receive(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode one bucket's messages into concatenated arrays of fingerprints and values."""
        truncated_keys = unpack_binary_array(messages["keys"], np.uint8)[0].reshape(
            -1, self.key_bytes
        )
        keys = np.zeros((len(truncated_keys), 8), np.uint8)
        keys[:, : self.key_bytes] = truncated_keys
        return (
            keys.view("<u8").ravel(),
            unpack_binary_array(messages["payload"], self.value_type)[0],
        )

    def reply(self, messages: pa.Table, results: np.ndarray) -> Columns:
        """Encode one result per received fingerprint as ``REPLY`` rows addressed to the source blocks."""
        _, offsets = unpack_binary_array(messages["payload"], self.value_type)
        return [
            messages["bucket"],
            messages["block"],
            pack_binary_array(results, offsets),
        ]


def decode_replies(replies: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    """Decode the results for one block, in the order of the sorted fingerprints it sent."""
    return unpack_binary_array(replies.sort_by("bucket")["payload"], dtype)[0]


def partition_into_blocks(docs: DataFrame) -> tuple[GroupedData, CorpusSize]:
    """Hash-partition a corpus into numbered blocks that replies can be routed to, and also return its size.

    Each row has a ``copies`` count. Hashing cannot separate rows with the same id and text, so if the duplicates of
    any row would overflow a block, identical rows are aggregated first. A plan that reads the blocks twice, to send
    messages and to apply the replies, shuffles them only once.
    """
    row_hash = F.xxhash64("doc_id", "text")
    hash_stats = docs.groupBy(row_hash).agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("text")).alias("bytes")
    )
    num_docs, text_bytes, max_duplicate_bytes = hash_stats.selectExpr(
        "nvl(sum(copies), 0)",
        "nvl(sum(bytes), 0)",
        f"nvl(max((copies - 1) * (bytes / copies + {_ROW_BYTES})), 0)",
    ).first()
    if max_duplicate_bytes > BLOCK_BYTES:
        rows = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    else:
        rows = docs.selectExpr("doc_id", "text", "1L AS copies")
    num_blocks = choose_partition_count(
        docs.sparkSession, text_bytes + _ROW_BYTES * num_docs, BLOCK_BYTES
    )
    with_block_id = rows.withColumn(
        "block", F.pmod(row_hash, F.lit(num_blocks)).cast("int")
    )
    return group_by_partition_id(with_block_id, "block"), CorpusSize(
        num_docs, text_bytes
    )


def group_by_partition_id(df: DataFrame, number: str) -> GroupedData:
    """Group rows by block or bucket id. Ids are assigned to partitions round-robin, as hashing would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), number).groupBy(
        number
    )


def sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the sum of the values per key, and each entry's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, values, len(unique_keys)).astype(np.int64),
        inverse,
    )
