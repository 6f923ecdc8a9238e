"""Queries that clean, reshape and profile the stored preference lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairloom.model import ENTRY_KEYS, PAIR_KEYS, PROPOSER, on_side
from pairloom.operators import preferences, scores, sketches
from pairloom.plans.folders import resolve_output_dir
from pairloom.plans.scratch import materialize
from pairloom.sources import nested_lists
from pairloom.sources.tables import load, load_edges, load_prefs, load_side, save


def normalize_preferences(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the lists to ``clean`` with dense ranks and positions, and incomplete entries to ``quarantine``."""
    out = resolve_output_dir(spark, out, "normalized")
    prefs = load_prefs(spark, tables)
    save(preferences.find_incomplete_entries(prefs), f"{out}/quarantine")
    return save(preferences.normalize(prefs), f"{out}/clean")


def pack_preference_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Collect each proposer's entries into an ordered array."""
    nested_df = nested_lists.nest_preferences(load_side(spark, tables, PROPOSER))
    return nested_df.selectExpr("agent_id AS proposer_id", "entries", "prefs")


def unpack_preference_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Explode ``agent_lists`` into one row per entry, with a null row for each empty list."""
    exploded_df = nested_lists.explode_preferences(load(spark, tables, "agent_lists"))
    return exploded_df.select(
        on_side(PROPOSER).alias("is_proposer"),
        "agent_id",
        "candidate_id",
        "pref_rank",
        "pos",
    )


def audit_agent_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Count each nested list's invalid and duplicate elements, and check that its ranks are sorted and dense."""
    audit_df = nested_lists.audit(load(spark, tables, "agent_lists"))
    return audit_df.select(on_side(PROPOSER).alias("is_proposer"), "*").drop("side")


def transpose_preferences(spark: SparkSession, tables: str) -> DataFrame:
    """Return the proposers that list each acceptor, numbered by position."""
    transposed_df = preferences.transpose(load_side(spark, tables, PROPOSER))
    return transposed_df.selectExpr(
        "candidate_id AS acceptor_id", "agent_id AS proposer_id", "pos", "pref_rank"
    )


def assign_random_ties(
    spark: SparkSession, tables: str, p_tie: float = 0.2, draw_key: int = 0
) -> DataFrame:
    """Randomly reassign the ties in the proposers' lists, preserving the stored order."""
    reranked_df = preferences.assign_ties(
        load_side(spark, tables, PROPOSER), p_tie, draw_key
    )
    return reranked_df.selectExpr(
        "agent_id AS proposer_id", "candidate_id AS acceptor_id", "pos", "new_rank"
    )


def lookup_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """For each rating in ``pair_ratings``, look up whether the two agents list each other and at what ranks."""
    rated_pairs = (
        load(spark, tables, "pair_ratings").select("rating_id", *PAIR_KEYS).distinct()
    )
    ranks = preferences.lookup_ranks(rated_pairs, load_prefs(spark, tables))
    return ranks.select(
        "rating_id",
        *PAIR_KEYS,
        "proposer_lists",
        "proposer_rank",
        "acceptor_lists",
        "acceptor_rank",
    )


def tie_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each agent's groups of equally ranked candidates."""
    return preferences.tie_groups(load_prefs(spark, tables))


def empty_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Return the agents on either side whose preference list is empty."""
    return preferences.empty_lists(load_prefs(spark, tables))


def preference_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the agent count, mean list length and mean ties per list for each side."""
    return preferences.compute_side_stats(load_prefs(spark, tables))


def rank_by_score(spark: SparkSession, tables: str) -> DataFrame:
    """Build both sides' preference lists, with ties, from the latest scores in ``pair_ratings``."""
    return scores.rank_by_score(
        materialize(scores.get_latest_scores(load(spark, tables, "pair_ratings")))
    )


def mutual_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs of agents that list each other, with both ranks."""
    return preferences.mutual_pairs(load_prefs(spark, tables))


def one_sided_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unreciprocated entries, which can never be matched, with the reason for each."""
    return preferences.one_sided_entries(load_prefs(spark, tables)).select(
        *ENTRY_KEYS, "pref_rank", "reason"
    )


def approx_list_length_quantiles(
    spark: SparkSession, tables: str, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of list length and of how often agents are listed, to measure a market's skew."""
    return sketches.estimate_list_length_quantiles(load_prefs(spark, tables), per_mille)


def approx_popular_acceptors(
    spark: SparkSession, tables: str, places: int = 20
) -> DataFrame:
    """Estimate the most frequently listed acceptors, which will be hot keys during matching."""
    return sketches.estimate_top_acceptors(load_side(spark, tables, PROPOSER), places)


def approx_rival_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each proposer's number of distinct competitors for the acceptors it could be matched with."""
    return sketches.estimate_rival_counts(load_edges(spark, tables))
