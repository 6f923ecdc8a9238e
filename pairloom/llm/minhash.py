"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles."""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.llm.batches import (
    Columns,
    as_bytes,
    rows_to_columns,
    map_chunks,
    map_cogroups,
    map_groups,
)
from pairloom.llm.components import (
    LINK_SCHEMA,
    union_edges,
    find_connected_components,
    tile_pairs,
    split_tile_pair,
)
from pairloom.llm.corpus import select_id_and_text, choose_partition_count, store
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
from pairloom.llm.weighted_sampling import (
    SHINGLE_DTYPE,
    ConsistentSampler,
    term_weight,
    weighted_jaccard,
)
from pairloom.llm.words import (
    GOLDEN_GAMMA,
    Tokens,
    combine,
    make_lowercase_table,
    split_words,
)
from pairloom.plans.groups import join_groups
from pairloom.plans.scratch import ScratchTables

_SKETCH_SCHEMA = "doc_id long, digest binary, rarity double, load long, buckets array<long>, weight double, shingles binary"
# Fixed load per document on top of its shingle count, so that the number of documents per tile is also bounded.
_BASE_DOCUMENT_LOAD = 256
_EPSILON = 1e-9


class MinHashConfig(NamedTuple):
    """The similarity threshold and the shingling and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold collides in at least one band with probability 99.96%.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_load: int = 1 << 18,
) -> DataFrame:
    """Return one row per ``doc_id``, with the smallest id in its cluster as ``class_id`` and a ``kept`` flag.

    Clusters are connected components. Two documents share an edge if their signatures collide in an LSH band and
    their exact weighted Jaccard similarity is at least the threshold. Shingles are word n-grams, split on whitespace
    with A to Z lowercased, and weighted by ``(1 + ln tf) * (2 - ln df / ln N)`` over all N documents. The IDF is
    scaled to [1, 2] so that text shared by many near duplicates is not outweighed by the edits between them.

    A text shorter than one shingle becomes a single shingle, so null, empty and blank texts form one cluster. Rows
    with a null id are dropped. Rows sharing an id are one document with the union of their edges. Other columns
    are ignored. ``tile_load`` limits how many shingles a task compares at once and does not affect the result.
    """
    if not 0 < similarity.threshold <= 1 or min(*similarity[1:4], tile_load) < 1:
        raise ValueError(
            f"the threshold must be in (0, 1] and all sizes positive, not {similarity}, {tile_load}"
        )
    docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    scratch = ScratchTables()
    sketches = store(_compute_sketches(docs, similarity), scratch)
    first_sketch = F.min(F.struct(*sketches.drop("digest").columns)).alias("first")
    unique_sketches = store(
        sketches.groupBy("digest").agg(first_sketch).select("digest", "first.*"),
        scratch,
    )
    duplicate_edges = join_groups(
        sketches.selectExpr("digest", "doc_id AS node"),
        unique_sketches.selectExpr("digest", "doc_id AS other"),
        ["digest"],
    )

    vectors = unique_sketches.select("doc_id", "weight", "shingles")
    members = store(_find_bucket_members(unique_sketches), scratch)
    pivot_edges = store(
        _link_to_pivots(members, vectors, similarity.threshold), scratch
    )
    remaining_edges = _link_remaining_members(
        members, pivot_edges, vectors, similarity.threshold, tile_load
    )
    roots = find_connected_components(
        duplicate_edges.drop("digest").union(pivot_edges).union(remaining_edges)
    )
    scratch.keep_only()

    clusters = (
        docs.select("doc_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    )
    return clusters.selectExpr(
        "doc_id", "coalesce(other, doc_id) AS class_id", "other IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, with all its columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    kept_ids = cluster_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    # Each task shuffles only one row per duplicate id. A semi join would be pushed below the window and shuffle them all.
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(kept_ids, "doc_id")
        .select("row.*")
    )


def _compute_sketches(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute shingle document frequencies, then a weighted sketch of each document that may have a near duplicate."""
    blocks, corpus_size = partition_into_blocks(docs)
    buckets = FingerprintBuckets(
        choose_partition_count(docs.sparkSession, corpus_size.text_bytes, BLOCK_BYTES),
        np.float32,
        key_bytes=6,
    )

    def count_doc_freqs(block: pa.Table) -> Columns:
        shingles, _ = _extract_shingles(block, similarity.shingle_words)
        (keys, doc_freqs), copies = (
            np.unique(shingles.keys, return_counts=True),
            block["copies"].to_numpy(),
        )
        for doc_index in np.flatnonzero(copies > 1):
            doc_freqs[np.searchsorted(keys, shingles.keys[shingles.of(doc_index)])] += (
                copies[doc_index] - 1
            )
        return buckets.post(keys, doc_freqs, block["block"][0].as_py())

    def sum_doc_freqs(messages: pa.Table) -> Columns:
        _, doc_freqs, key_indices = sum_by_key(*buckets.receive(messages))
        return buckets.reply(messages, doc_freqs[key_indices].astype(np.float32))

    requests = group_by_partition_id(
        map_groups(blocks, count_doc_freqs, MESSAGE), "bucket"
    )
    replies = group_by_partition_id(map_groups(requests, sum_doc_freqs, REPLY), "block")
    return map_cogroups(
        blocks,
        replies,
        partial(_sketch_block, similarity, corpus_size.documents),
        _SKETCH_SCHEMA,
    )


def _extract_shingles(block: pa.Table, shingle_words: int) -> tuple[Tokens, np.ndarray]:
    words = split_words(as_bytes(block["text"]), make_lowercase_table())
    return (
        words.padded(GOLDEN_GAMMA, 0, np.maximum(shingle_words - words.lengths, 0))
        .ngrams(shingle_words)
        .distinct()
    )


def _sketch_block(
    similarity: MinHashConfig, documents: int, block: pa.Table, replies: pa.Table
) -> Columns:
    shingles, term_freqs = _extract_shingles(block, similarity.shingle_words)
    doc_freqs = decode_replies(replies, np.float32)[
        np.unique(shingles.keys, return_inverse=True)[1]
    ]
    records = np.empty(len(term_freqs), SHINGLE_DTYPE)
    records["key"], records["repeats"] = shingles.keys, term_freqs
    records["idf"] = 2 - np.log(doc_freqs, dtype=np.float64) / math.log(
        max(documents, 2)
    )
    weights = term_weight(term_freqs) * records["idf"]
    is_shared = doc_freqs > 1
    total_weights = shingles.per_text(weights)
    # Shingles unique to a document are in no intersection, so prune documents with too little shared weight to match.
    is_candidate = (
        shingles.per_text(weights * is_shared)
        >= (similarity.threshold - _EPSILON) * total_weights
    )

    sampler = ConsistentSampler(
        similarity.bands * similarity.band_rows, similarity.seed
    )
    doc_ids, rows = block["doc_id"].to_numpy(), []
    for doc_index in np.flatnonzero(is_candidate):
        span = shingles.of(doc_index)
        signature = sampler.sample(shingles.keys[span], weights[span]).reshape(
            similarity.band_rows, similarity.bands
        )
        buckets = reduce(combine, signature, np.arange(similarity.bands)).view(np.int64)
        digest = xxhash.xxh3_128_digest(records[span].tobytes())
        shared_records = records[span][is_shared[span]]
        mean_idf = records["idf"][span].mean(dtype=np.float64)
        load = len(shared_records) + _BASE_DOCUMENT_LOAD
        rows.append(
            (
                doc_ids[doc_index],
                digest,
                mean_idf,
                load,
                buckets,
                total_weights[doc_index],
                shared_records.tobytes(),
            )
        )
    return rows_to_columns(rows)


def _find_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of each non-singleton LSH bucket with its ``pivot``, the member with the lowest mean IDF."""
    members = unique_sketches.select(
        "doc_id", "rarity", "load", F.explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("rarity", "doc_id")).alias("pivot"), F.count("*").alias("n")
    )
    return join_groups(members, pivots.filter("n > 1"), ["bucket"]).select(
        "bucket", "doc_id", "load", "pivot"
    )


def _link_to_pivots(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify each document against the best pivot among its buckets, which resolves dense clusters in linear time."""

    def verify_pairs(pairs: pa.RecordBatch) -> Columns:
        doc_vectors = pairs.select(["weight", "shingles"])
        pivot_vectors = pairs.select(["pivot_weight", "pivot_shingles"]).rename_columns(
            doc_vectors.column_names
        )
        similarities = [
            weighted_jaccard(doc_vectors[i : i + 1], pivot_vectors[i : i + 1]).item()
            for i in range(len(pairs))
        ]
        return (
            pairs.select(["doc_id", "other"])
            .filter(np.array(similarities) >= threshold - _EPSILON)
            .columns
        )

    candidate_pairs = (
        members.groupBy("doc_id")
        .agg(F.min("pivot")["doc_id"].alias("other"))
        .filter("doc_id != other")
    )
    pivots = vectors.toDF("other", "pivot_weight", "pivot_shingles")
    return map_chunks(
        join_groups(candidate_pairs.join(vectors, "doc_id"), pivots, ["other"]),
        verify_pairs,
        LINK_SCHEMA,
        by="shingles",
    )


def _link_remaining_members(
    members: DataFrame,
    pivot_edges: DataFrame,
    vectors: DataFrame,
    threshold: float,
    tile_load: int,
) -> DataFrame:
    """Run tiled pairwise comparisons in each bucket whose members span more than one pivot group (``family``).

    In a large bucket the largest group is the ``core``. Its tiles are numbered last and not paired with each other.
    """
    labeled_members = members.join(
        pivot_edges.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled_members = labeled_members.select(
        "bucket", "doc_id", "load", F.coalesce("other", "doc_id").alias("family")
    )
    group_stats = labeled_members.groupBy("bucket", "family").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("load", "family")).alias("core"),
    )
    # Different bands often produce buckets with identical members, so deduplicate on the membership hash.
    by_membership = bucket_stats.filter("load > core.load").groupBy("roster")
    unresolved_buckets = by_membership.agg(
        F.expr("min(struct(bucket, load, core)) AS one")
    ).select("one.*")
    tile_plans = unresolved_buckets.withColumn(
        "core", F.when(F.col("load") > tile_load, F.col("core"))
    ).selectExpr(
        "bucket",
        "core.family AS core",
        f"ceil(coalesce(core.load, 0) / {tile_load}) AS core_tiles",
        f"ceil((load - coalesce(core.load, 0)) / {tile_load}) AS stray_tiles",
    )
    tiled_members = join_groups(labeled_members, tile_plans, ["bucket"]).selectExpr(
        "bucket",
        "doc_id",
        "if(family = core, stray_tiles + pmod(hash(doc_id), core_tiles), pmod(hash(doc_id), stray_tiles)) AS tile",
        "if(family = core, stray_tiles, stray_tiles + core_tiles) AS partners",
    )

    def find_edges(tile_pair: pa.Table) -> Columns:
        # Sort by id so that a retried task picks the same spanning edges.
        tile_pair = tile_pair.sort_by("doc_id")
        low_indices, high_indices = split_tile_pair(tile_pair)
        left, right = np.nonzero(
            weighted_jaccard(tile_pair.take(low_indices), tile_pair.take(high_indices))
            >= threshold - _EPSILON
        )
        doc_ids = tile_pair["doc_id"].to_numpy()
        roots = doc_ids[
            union_edges(
                np.arange(len(tile_pair)), low_indices[left], high_indices[right]
            )
        ]
        return [doc_ids[doc_ids != roots], roots[doc_ids != roots]]

    return map_groups(
        tile_pairs(
            tiled_members.join(vectors, "doc_id"), ["bucket"], F.col("partners")
        ),
        find_edges,
        LINK_SCHEMA,
    )
