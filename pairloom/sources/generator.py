"""Generate reproducible random markets with incomplete lists and ties.

The n-by-n grid of possible pairs is never enumerated. It is split into tiles with a bounded expected
number of sampled pairs, and each task samples a tile's cells using geometrically distributed skips
(Batagelj and Brandes, *Efficient Generation of Large Random Networks*, 2005). The cost is proportional
to the output size, and one large request parallelizes across the cluster as well as many small ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.functions.draws import random_long, uniform
from pairloom.functions.sql import columns
from pairloom.model import AGENT_KEYS, ENTRY_KEYS, MARKET_KEY, order_keys_for_sort
from pairloom.operators.preferences import pairs_to_entries
from pairloom.plans.groups import single_row_df, explode_range
from pairloom.plans.settings import get_shuffle_partitions

# Pickle the tile sampler by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_SCHEMA = (
    "request_id long, side_size long, p_incomplete double, p_tie double, draw_key long"
)

# Defaults for options that a request omits.
REQUEST_DEFAULTS = {"side_size": 100, "p_incomplete": 0.8, "p_tie": 0.2}

PAIRS_PER_TILE = 1 << 16


def create_single_request(
    spark: SparkSession,
    side_size: int | None = None,
    p_incomplete: float | None = None,
    p_tie: float | None = None,
    draw_key: int | None = None,
) -> DataFrame:
    """Create a single-row requests DataFrame with ``request_id`` 1."""
    options = {
        "side_size": side_size,
        "p_incomplete": p_incomplete,
        "p_tie": p_tie,
        "draw_key": draw_key,
    }
    return single_row_df(spark, request_id=1, **options).to(
        StructType.fromDDL(REQUEST_SCHEMA)
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults and set ``reason`` to the first out-of-range option. ``draw_key`` defaults to a hash of the id."""
    filled_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in REQUEST_DEFAULTS.items()
    }
    filled_columns["draw_key"] = F.coalesce("draw_key", F.xxhash64("request_id"))
    reason = """CASE WHEN side_size < 1 THEN 'side_size'
                     WHEN NOT (p_incomplete >= 0 AND p_incomplete < 1) THEN 'p_incomplete'
                     WHEN NOT (p_tie >= 0 AND p_tie <= 1) THEN 'p_tie' END"""
    return requests.withColumns(filled_columns).withColumn("reason", F.expr(reason))


def generate_lists(
    requests: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Generate each agent's list as an array of signed ``tokens``, with one ``market_id`` per valid request.

    A pair is omitted with probability ``p_incomplete`` and otherwise listed by both agents. A proposer
    with an empty list gets one random acceptor. Each list is ordered independently, and each entry after
    the first is tied with the previous one with probability ``p_tie``.
    """
    entry = F.when(F.col("token").isNotNull(), F.struct("place", "token"))
    lists = _generate_grouped_entries(requests, pairs_per_tile).agg(
        F.sort_array(F.collect_list(entry))["token"].alias("drawn")
    )
    return lists.selectExpr(
        MARKET_KEY,
        *AGENT_KEYS,
        "transform(drawn, (token, i) -> IF(i = 0, abs(token), token)) AS tokens",
    )


def compute_list_stats(lists: DataFrame) -> DataFrame:
    """Compute ``agents``, ``avg_length`` and ``avg_ties`` per market and side of the generated lists."""
    return _aggregate_list_stats(
        lists.withColumns(
            columns(
                length="size(tokens)", ties="size(filter(tokens, token -> token < 0))"
            )
        )
    )


def generate_list_stats(requests: DataFrame) -> DataFrame:
    """Return ``compute_list_stats(generate_lists(requests))`` using only counts, so no list has to fit in a row."""
    tie_count_expr = "count_if(token < 0) - nvl(min_by(int(token < 0), nvl2(token, place, NULL)), 0) AS ties"
    return _aggregate_list_stats(
        _generate_grouped_entries(requests, PAIRS_PER_TILE).agg(
            F.expr("count(token) AS length"), F.expr(tie_count_expr)
        )
    )


def _aggregate_list_stats(lists: DataFrame) -> DataFrame:
    means = [F.avg(name).alias(f"avg_{name}") for name in ("length", "ties")]
    return lists.groupBy(MARKET_KEY, "side").agg(F.count("*").alias("agents"), *means)


def _generate_grouped_entries(requests: DataFrame, pairs_per_tile: int) -> GroupedData:
    """Generate entries grouped by agent, with a signed ``token`` and sort key ``place``. Null tokens are agent placeholders."""
    valid_requests = validate_requests(requests).filter("reason IS NULL")
    schema = f"{MARKET_KEY} long, draw_key long, p_tie double, proposer_id long, acceptor_id long"
    sampled_entries = pairs_to_entries(
        _build_tiles(valid_requests, pairs_per_tile).mapInArrow(
            _sample_tile_pairs, schema
        )
    ).filter("agent_id IS NOT NULL")
    seed = F.col("draw_key")
    candidate = F.col("candidate_id")
    token = F.when(
        uniform(seed, "tie", *ENTRY_KEYS) < F.col("p_tie"), -candidate
    ).otherwise(candidate)
    entries = sampled_entries.withColumns(
        {"token": token, "place": random_long(seed, "order", *ENTRY_KEYS)}
    )
    return entries.groupBy(*order_keys_for_sort([MARKET_KEY, *AGENT_KEYS]))


def _build_tiles(requests: DataFrame, pairs_per_tile: int) -> DataFrame:
    """Return one row per tile of ``height`` proposers by ``width`` acceptors, spread across the shuffle partitions."""
    tile_dimensions = (
        requests.withColumn(
            "width",
            F.expr(f"bigint(least(side_size, {pairs_per_tile} / (1 - p_incomplete)))"),
        )
        .withColumn(
            "height",
            F.expr(
                f"greatest(1, bigint({pairs_per_tile} / greatest(1, width * (1 - p_incomplete))))"
            ),
        )
        .withColumn("across", F.expr("(side_size - 1) div width + 1"))
    )
    return (
        explode_range(
            tile_dimensions, F.expr("((side_size - 1) div height + 1) * across"), "tile"
        )
        .repartition(
            get_shuffle_partitions(requests.sparkSession), "request_id", "tile"
        )
        .withColumns(
            columns(top="tile div across * height", left="tile % across * width")
        )
        .withColumns(
            columns(
                height="least(height, side_size - top)",
                width="least(width, side_size - left)",
            )
        )
    )


def _sample_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sampled pairs of each tile. The leftmost tiles also emit a null-proposer row for every acceptor."""
    for batch in batches:
        for tile in batch.to_pylist():
            rng = np.random.default_rng([tile["draw_key"] % 2**64, tile["tile"]])
            sampled_cells = _sample_cells(
                rng, tile["height"] * tile["width"], tile["p_incomplete"]
            )
            rows, cols = np.divmod(sampled_cells, tile["width"])
            agent_offsets = np.arange(tile["height"] if tile["left"] == 0 else 0)
            empty_rows = np.setdiff1d(agent_offsets, rows)
            proposers = tile["top"] + np.concatenate([rows, empty_rows, agent_offsets])
            fallback_acceptors = rng.integers(tile["side_size"], size=len(empty_rows))
            acceptors = np.concatenate(
                [tile["left"] + cols, fallback_acceptors, tile["top"] + agent_offsets]
            )
            null_mask = np.arange(len(proposers)) >= len(proposers) - len(agent_offsets)
            constant_columns = [
                np.full(len(proposers), tile[name])
                for name in ("request_id", "draw_key", "p_tie")
            ]
            yield pa.record_batch(
                [
                    *constant_columns,
                    pa.array(proposers + 1, mask=null_mask),
                    acceptors + 1,
                ],
                names=[MARKET_KEY, "draw_key", "p_tie", "proposer_id", "acceptor_id"],
            )


def _sample_cells(
    rng: np.random.Generator, num_cells: int, p_incomplete: float
) -> np.ndarray:
    """Sample ascending indices below ``num_cells``, dropping each with probability ``p_incomplete``."""
    chunks, last_index = [], -1
    while last_index < num_cells:
        gaps = rng.geometric(
            1 - p_incomplete,
            size=int((num_cells - last_index) * (1 - p_incomplete)) + 16,
        )
        chunks.append(last_index + np.minimum(gaps, num_cells + 1).cumsum())
        last_index = chunks[-1][-1]
    indices = np.concatenate(chunks)
    return indices[indices < num_cells]
