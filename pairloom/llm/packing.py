"""Bin packing of document pieces into training sequences, using an island-model genetic algorithm.

Pieces are ranked by length and assigned round-robin to *pools* of bounded size, so every pool has the length
distribution of the whole corpus and packs about as efficiently. Each pool evolves on several *islands*, one shuffle
group per island. After each epoch, every island's best packing migrates to the next island in its pool.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.llm.batches import (
    Columns,
    as_bytes,
    rows_to_columns,
    lengths_to_offsets,
    map_groups,
)
from pairloom.llm.corpus import choose_partition_count, store
from pairloom.llm.genetic import Island
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import get_max_group_rows, get_shuffle_partitions

_INDIVIDUAL_SCHEMA = "pool long, island long, bins long, evenness long, packing binary"
_PLACEMENT_SCHEMA = "rank long, sequence_id long, offset long"


class GeneticConfig(NamedTuple):
    """Search parameters for each pool of up to ``pool_pieces`` pieces. ``children`` is per island and epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 12
    seed: int = 0


class _PoolLayout(NamedTuple):
    """The round-robin assignment of ranks to ``size`` pools.

    ``longer[n]`` is the number of pieces longer than ``capacity - n``. Full-length pieces belong to no pool.
    """

    longer: np.ndarray
    size: int

    @property
    def capacity(self) -> int:
        return len(self.longer) - 1

    def ranks(self, pool: int) -> np.ndarray:
        return np.arange(self.longer[1] + pool, self.longer[-1], self.size)

    def lengths(self, pool: int) -> np.ndarray:
        return (
            self.capacity + 1 - np.searchsorted(self.longer, self.ranks(pool), "right")
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, breeding: GeneticConfig = GeneticConfig()
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` within that sequence.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. No pool uses more
    sequences than best-fit decreasing would. The result is independent of row order and stable across task retries.

    Duplicate rows are each placed. Pieces of equal length are ordered by a hash and then by their ids, which may be
    null. A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Other columns are passed through,
    but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    if min(capacity, *breeding[:4]) < 1:
        raise ValueError(
            f"capacity and the sizes of the breeding must be positive, not {capacity} and {breeding}"
        )
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("row")
    )
    rows = store(rows, ScratchTables())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    rank_offsets = lengths_to_offsets(
        [counts.get(length, 0) for length in range(capacity, 0, -1)]
    )
    pools = _PoolLayout(
        rank_offsets,
        math.ceil((rank_offsets[-1] - rank_offsets[1]) / breeding.pool_pieces),
    )

    # Materialize the placements, or the planner would estimate their size from the small island table and broadcast them.
    placed = _rank_by_length(rows, rank_offsets).join(
        store(_evolve_packings(spark, pools, breeding), ScratchTables()), "rank", "left"
    )
    # A sequence's id is the rank of its first piece.
    return placed.selectExpr(
        "row.*",
        "coalesce(sequence_id, rank) AS sequence_id",
        "coalesce(offset, 0) AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_into_pieces`` rows by ``sequence_id`` into concatenated ``ids`` and piece start ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _rank_by_length(rows: DataFrame, rank_offsets: np.ndarray) -> DataFrame:
    """Rank pieces from 0 by descending length. Lengths are salted to avoid skew, as most pieces may be full-length."""
    num_salts = choose_partition_count(
        rows.sparkSession, int(rank_offsets[-1]), get_max_group_rows(rows.sparkSession)
    )
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_salts))
    )
    preceding_salts = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_longer_pieces = F.element_at(
        F.lit(rank_offsets[::-1].copy()), (F.col("length") + 1).cast("int")
    )
    group_offset = num_longer_pieces + F.coalesce(
        F.sum("count").over(preceding_salts), F.lit(0)
    )
    offsets_df = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", group_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(offsets_df, ["length", "salt"]).select(
        "row", (F.col("before") + row_number - 1).alias("rank")
    )


def _evolve_packings(
    spark: SparkSession, pools: _PoolLayout, breeding: GeneticConfig
) -> DataFrame:
    """Run the genetic algorithm and return the ``sequence_id`` and ``offset`` of every rank in the pools."""
    members = spark.range(pools.size * breeding.islands).selectExpr(
        f"id DIV {breeding.islands} AS pool",
        f"id % {breeding.islands} AS island",
        "cast(NULL AS binary) AS packing",
    )
    for epoch in range(breeding.epochs):
        # Islands are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
        islands = members.repartition(
            get_shuffle_partitions(spark), "pool", "island"
        ).groupBy("pool", "island")
        members = map_groups(
            islands, partial(_run_epoch, pools, breeding, epoch), _INDIVIDUAL_SCHEMA
        )
    return map_groups(
        members.groupBy("pool"), partial(_compute_placements, pools), _PLACEMENT_SCHEMA
    )


def _run_epoch(
    pools: _PoolLayout, breeding: GeneticConfig, epoch: int, members: pa.Table
) -> Columns:
    pool = members["pool"][0].as_py()
    island_id = members["island"][0].as_py()
    island = Island(
        pools.lengths(pool),
        pools.capacity,
        np.random.default_rng([breeding.seed, pool, island_id, epoch]),
    )
    population = [
        np.frombuffer(packing, np.int32)
        for packing in sorted(as_bytes(members["packing"].drop_null()))
    ]
    survivors = island.evolve(
        population or island.founders(breeding.population),
        breeding.population,
        breeding.children,
    )
    assignments = [(island_id, packing) for packing in survivors] + [
        ((island_id + 1) % breeding.islands, survivors[0])
    ]
    return rows_to_columns(
        (pool, target_island, *island.cost(bins), bins.astype(np.int32).tobytes())
        for target_island, bins in assignments
    )


def _compute_placements(pools: _PoolLayout, members: pa.Table) -> Columns:
    """Convert a pool's best packing into sequence ids and offsets, placing each bin's pieces contiguously."""
    best = members.sort_by(
        [(name, "ascending") for name in ("bins", "evenness", "packing")]
    )[:1].to_pylist()[0]
    packing = np.frombuffer(best["packing"], np.int32)
    order = np.argsort(packing, kind="stable")
    ranks = pools.ranks(best["pool"])[order]
    starts = lengths_to_offsets(pools.lengths(best["pool"])[order])[:-1]
    first_in_bin = np.searchsorted(packing[order], packing[order])
    return [ranks, ranks[first_in_bin], starts - starts[first_in_bin]]
