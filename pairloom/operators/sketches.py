"""Approximate statistics for a single market, using sketches that support map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.model import (
    ACCEPTOR,
    PROPOSER,
    entry_pair_columns,
    is_entry,
    is_mutual,
    on_side,
    side_name,
)
from pairloom.operators.preferences import entries_and_owners
from pairloom.plans.folders import get_input_bytes
from pairloom.plans.groups import Groups, join_groups
from pairloom.plans.settings import get_shuffle_partitions, estimate_partition_count

# HyperLogLog precision (lgConfigK), giving standard errors of 0.8% and 2.3% respectively.
_LISTING_BITS = 14
_RIVAL_BITS = 11
# Approximate minimum size of two IDs and a rank in a compressed file.
_ENTRY_BYTES = 3


def estimate_list_length_quantiles(
    prefs: DataFrame, per_mille: Sequence[int], error: float = 0.0005
) -> DataFrame:
    """Return an ``estimate`` of each quantile of the owners' 'list_length' and 'times_listed', per side.

    Every agent is counted, and the rank error of an estimate is at most ``error``, as a fraction of the agents.

    Rows are hash-partitioned by pair before any aggregation, with the partition count based on input file size.
    No task holds more than one partition, and even a heavily skewed agent has only one subtotal per partition.
    """
    spark = prefs.sparkSession
    num_partitions = estimate_partition_count(
        spark, get_input_bytes(prefs) // _ENTRY_BYTES
    ) or get_shuffle_partitions(spark)
    salted_df = prefs.withColumn(
        "_slice", F.pmod(F.hash(*entry_pair_columns().values()), F.lit(num_partitions))
    )
    roles = F.array(
        F.struct(
            on_side(PROPOSER).alias("is_proposer"), "agent_id", F.expr("true AS owner")
        ),
        F.struct(
            on_side(ACCEPTOR).alias("is_proposer"),
            F.expr("candidate_id AS agent_id"),
            F.expr("false AS owner"),
        ),
    )
    measures = ["list_length", "times_listed"]
    quantiles = [level / 1000 for level in per_mille]
    per_agent_df = (
        entries_and_owners(
            salted_df.repartitionById(num_partitions, "_slice"), "_slice"
        )
        .select("_slice", is_entry().alias("real"), F.inline(roles))
        .groupBy("_slice", "is_proposer", "agent_id")
        .agg(
            F.expr("count_if(real AND owner) AS list_length"),
            F.expr("count_if(real AND NOT owner) AS times_listed"),
            F.expr("any(owner) AS known"),
        )
        .repartition(num_partitions, "agent_id")
        .groupBy("is_proposer", "agent_id")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.bool_or("known").alias("known"),
        )
        .filter("known")
    )
    return (
        per_agent_df.groupBy(side_name(F.col("is_proposer")).alias("side"))
        .agg(
            *[
                F.percentile_approx(name, quantiles, math.ceil(5 / error)).alias(name)
                for name in measures
            ]
        )
        .unpivot("side", measures, "measure", "estimate")
        .withColumn("per_mille", F.lit(list(per_mille)))
        .select("side", "measure", F.inline(F.arrays_zip("per_mille", "estimate")))
    )


def estimate_top_acceptors(prefs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most listed acceptors, with a one-based ``place`` and an approximate ``listed_by`` count."""
    listed_by = F.hll_sketch_estimate(F.hll_sketch_agg("agent_id", _LISTING_BITS))
    counts_df = (
        prefs.filter(on_side(PROPOSER) & is_entry())
        .groupBy("candidate_id")
        .agg(listed_by.alias("listed_by"))
    )
    top_df = counts_df.orderBy(F.desc("listed_by"), "candidate_id").limit(top_n)
    sorted_df = top_df.selectExpr(
        "sort_array(collect_list(struct(-listed_by, candidate_id, listed_by))) AS leaders"
    )
    return sorted_df.select(F.posexplode("leaders")).selectExpr(
        "pos + 1 AS place", "col.candidate_id AS acceptor_id", "col.listed_by"
    )


def estimate_rival_counts(edges: DataFrame) -> DataFrame:
    """Count each proposer's ``mutual_entries`` and estimate how many ``rivals`` its acceptors rank at least as high.

    Avoids a self-join by building one HyperLogLog sketch per acceptor and rank. A cumulative union covers all
    proposers at that rank or better, and each proposer merges the cumulative sketches for its own entries.
    The merged sketch includes the proposer itself, so the estimate is reduced by one.
    """
    edges = edges.filter(is_mutual())
    tie_keys = ["acceptor_id", "acceptor_rank"]

    def build_cumulative_sketches(df: DataFrame, groups: Groups) -> DataFrame:
        rank_sketches_df = df.groupBy(*tie_keys).agg(
            F.hll_sketch_agg("proposer_id", _RIVAL_BITS).alias("field")
        )
        return groups.running(
            rank_sketches_df,
            ["acceptor_rank"],
            {"field": F.col("field")},
            F.hll_union_agg,
            F.hll_union,
        )

    sketches_df = Groups.of(edges, ["acceptor_id"]).each(
        edges, build_cumulative_sketches
    )
    rival_count = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("field")) - 1, F.lit(0)
    )
    by_proposer = join_groups(edges, sketches_df, tie_keys).groupBy("proposer_id")
    return by_proposer.agg(
        F.count("*").alias("mutual_entries"), rival_count.alias("rivals")
    )
