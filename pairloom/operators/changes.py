"""Apply a change log to preference lists.

For each entry, the change with the greatest (changed_at, change_id) wins, regardless of arrival order. A null rank
deletes the entry.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.model import ENTRY_KEYS, PAIR_KEYS, order_keys_for_sort, side_name
from pairloom.plans.groups import Groups, join_groups


def changes_to_edits(changes: DataFrame) -> DataFrame:
    """Convert change log rows to the ``prefs`` schema, keeping ``changed_at`` and ``change_id``."""
    return changes.select(
        side_name(F.col("is_proposer")).alias("side"),
        F.expr("IF(is_proposer, proposer_id, acceptor_id) AS agent_id"),
        F.expr("IF(is_proposer, acceptor_id, proposer_id) AS candidate_id"),
        F.col("new_rank").alias("pref_rank"),
        "changed_at",
        "change_id",
    )


def apply_changes(prefs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each entry into ``prefs``. Unchanged rows are anti-joined, not re-aggregated."""
    latest_rank = F.max(F.struct("changed_at", "change_id", "pref_rank"))["pref_rank"]
    updates = (
        changes_to_edits(changes)
        .groupBy(*order_keys_for_sort(ENTRY_KEYS))
        .agg(latest_rank.alias("pref_rank"))
    )
    return (
        join_groups(prefs, updates, ENTRY_KEYS, "anti")
        .select(*ENTRY_KEYS, "pref_rank")
        .unionByName(updates)
    )


def split_by_arrival(
    df: DataFrame, arrival: Column, num_batches: int
) -> list[DataFrame]:
    """Split a materialized log into roughly equal batches by ``arrival``, a non-null numeric column."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    quantiles = (
        df.agg(
            F.percentile_approx(arrival, [i / num_batches for i in range(num_batches)])
        ).first()[0]
        or [0] * num_batches
    )
    boundary_conditions = [
        F.lit(True),
        *(arrival > boundary for boundary in quantiles[1:]),
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(boundary_conditions)
    ]


def mutual_interest(changes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Count each pair's ``hits``, reciprocal rankings at most ``max_gap`` apart, with the first hit as ``mutual_at``.

    Uses a sweep line to avoid a self-join. Each ranking opens an interval of length ``max_gap``, and a running
    count gives the number of the other side's intervals that are open when the ranking is made.
    """
    rankings = changes.filter("new_rank IS NOT NULL")
    by_timestamp = rankings.groupBy(
        *PAIR_KEYS, "is_proposer", F.unix_micros("changed_at").alias("at")
    )
    events = by_timestamp.agg(F.count_distinct("change_id").alias("made")).selectExpr(
        *PAIR_KEYS,
        "is_proposer",
        f"stack(2, at, made, at + {max_gap // timedelta(microseconds=1)}L, -made) AS (at, opened)",
    )
    deltas_by_side = columns(
        by_proposer="IF(is_proposer, opened, 0)",
        by_acceptor="IF(is_proposer, 0, opened)",
    )
    return (
        Groups.of(rankings, PAIR_KEYS)
        .running(events, ["at", F.col("opened") < 0, "is_proposer"], deltas_by_side)
        .withColumn(
            "hits", F.expr("opened * IF(is_proposer, by_acceptor, by_proposer)")
        )
        .filter("hits > 0")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("hits").alias("hits"),
            F.timestamp_micros(F.min("at")).alias("mutual_at"),
        )
    )
