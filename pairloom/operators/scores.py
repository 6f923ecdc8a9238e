"""Derive preferences from scores. Higher scores rank better, and equal scores tie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.model import (
    AGENT_KEYS,
    ENTRY_KEYS,
    PAIR_KEYS,
    PROPOSER,
    SIDES,
    market_keys,
    on_side,
)
from pairloom.operators.preferences import pairs_to_entries
from pairloom.plans.groups import Groups, join_groups


def get_latest_scores(ratings: DataFrame) -> DataFrame:
    """Return each side's latest non-null score per pair, by (rated_at, rating_id), or null if it has none."""
    latest_score_cols = [
        F.expr(
            f"max_by({side}_score, nvl2({side}_score, struct(rated_at, rating_id), NULL)) AS {side}_score"
        )
        for side in SIDES
    ]
    return ratings.groupBy(*market_keys(ratings, *PAIR_KEYS)).agg(*latest_score_cols)


def compute_purchase_scores(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Score each customer-part pair by maximum discount (proposer score) and maximum quantity (acceptor score)."""
    line_items_df = lineitem.selectExpr(
        "l_orderkey AS orderkey", "l_partkey AS acceptor_id", "l_discount", "l_quantity"
    )
    order_customers_df = orders.selectExpr(
        "o_orderkey AS orderkey", "o_custkey AS proposer_id"
    )
    return (
        join_groups(line_items_df.dropna(), order_customers_df.dropna(), ["orderkey"])
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("l_discount").alias("proposer_score"),
            F.max("l_quantity").alias("acceptor_score"),
        )
    )


def scores_to_edges(scores: DataFrame) -> DataFrame:
    """Convert scores (one row per pair) to ``edges``. Solvers only compare ranks, so negated scores suffice."""
    return scores.withColumns(
        columns(**{f"{side}_rank": f"0L - {side}_score" for side in SIDES})
    )


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Convert scores (one row per pair) to ``prefs`` with ``score``, dense ranks and positions."""
    entries_df = pairs_to_entries(scores_to_edges(scores)).filter(
        "pref_rank IS NOT NULL"
    )
    ranked_df = Groups.of(entries_df, market_keys(scores, *AGENT_KEYS)).rank(
        entries_df, "pref_rank", "candidate_id"
    )
    score = F.when(on_side(PROPOSER), F.col("proposer_score")).otherwise(
        F.col("acceptor_score")
    )
    return ranked_df.select(
        *market_keys(scores, *ENTRY_KEYS),
        score.alias("score"),
        F.col("choice_no").alias("pref_rank"),
        "pos",
    )
