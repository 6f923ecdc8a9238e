"""Reports on market structure and matching outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairloom.jobs import collections
from pairloom.operators import outcomes
from pairloom.solvers import components, policies, shortlists
from pairloom.sources.tables import load_edges, load_instances, load_pairs, load_prefs


def market_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return the connected component (independent submarket) and its size for each agent in a mutual pair."""
    return components.find_connected_components(load_edges(spark, tables))


def prune_hopeless_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mutual pairs left after pruning those that untied first choices exclude from every stable matching."""
    return shortlists.compute_shortlists(load_edges(spark, tables))


def compare_solvers_by_config(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pairs each solver matches in the instance files, grouped by file header."""
    return collections.compare_solvers(load_instances(spark, tables))


def compare_proposing_sides(spark: SparkSession, tables: str) -> DataFrame:
    """Return each matched proposer's best and worst stable partner, and whether they differ."""
    best_df, worst_df = (
        pairs.selectExpr(
            "proposer_id",
            f"acceptor_id AS {prefix}_acceptor_id",
            f"proposer_rank AS {prefix}_rank",
        )
        for prefix, pairs in zip(
            ("best", "worst"),
            shortlists.find_optimal_matchings(load_edges(spark, tables)),
        )
    )
    differs = "best_acceptor_id != worst_acceptor_id AS differs"
    joined = best_df.join(worst_df, "proposer_id")
    return joined.selectExpr(
        "proposer_id",
        "best_acceptor_id",
        "worst_acceptor_id",
        "best_rank",
        "worst_rank",
        differs,
    )


def partner_rank_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the agents that get their first, second or later choice in the 'placed' and 'stable' matchings."""
    matchings = {
        "placed": load_pairs(spark, tables, "placements"),
        "stable": shortlists.optimal_matching(load_edges(spark, tables)),
    }
    return outcomes.compute_choice_distribution(matchings, load_prefs(spark, tables))


def unmatched_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return each agent left unmatched by the proposer-optimal matching, with the reason."""
    edges = load_edges(spark, tables, one_sided=True)
    return outcomes.unmatched_reasons(
        shortlists.optimal_matching(edges), edges, load_prefs(spark, tables)
    )


def acceptor_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each acceptor's demand, rejection count and cutoff rank."""
    edges = load_edges(spark, tables, one_sided=True)
    return outcomes.acceptor_demand(
        shortlists.optimal_matching(edges), edges, load_prefs(spark, tables)
    )


def shortlist_sweep(
    spark: SparkSession, tables: str, depths: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Measure how truncating the proposers' lists at each depth affects matching size and stability."""
    return policies.compute_shortlist_costs(
        load_edges(spark, tables, one_sided=True), depths
    )
