"""Reports on matching outcomes. A ``matching`` here is a solver's result: one-to-one pairs with both ranks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.model import (
    ACCEPTOR,
    AGENT_KEYS,
    ENTRY_KEYS,
    PAIR_KEYS,
    is_entry,
    market_keys,
    on_side,
    side_name,
)
from pairloom.operators.preferences import agents, pairs_to_entries, apply_per_list
from pairloom.plans.groups import Groups, join_groups, union_by_name


def assignments(matching: DataFrame, prefs: DataFrame) -> DataFrame:
    """Return every agent that has a preference list, with its ``partner_id`` and ``partner_rank`` (null if unmatched)."""
    return with_partners(agents(prefs), matching)


def with_partners(agents_df: DataFrame, matching: DataFrame) -> DataFrame:
    """Add ``partner_id`` and ``partner_rank`` to a DataFrame with one row per agent."""
    keys = market_keys(agents_df, *AGENT_KEYS)
    partners = pairs_to_entries(matching).selectExpr(
        *keys, "candidate_id AS partner_id", "pref_rank AS partner_rank"
    )
    return agents_df.join(partners, keys, "left")


def get_proposer_outcomes(pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Return every proposer that has a preference list, with its partner as ``acceptor_id`` (null if unmatched)."""
    proposers = (
        agents(prefs)
        .filter(~on_side(ACCEPTOR))
        .selectExpr(*market_keys(prefs), "agent_id AS proposer_id")
    )
    return proposers.join(
        pairs.select(*market_keys(prefs, *PAIR_KEYS)), proposers.columns, "left"
    )


def acceptor_demand(
    matching: DataFrame, edges: DataFrame, prefs: DataFrame
) -> DataFrame:
    """Compute demand metrics for each acceptor that has a preference list or appears in one.

    ``listed_by`` counts the proposers that list it, ``first_choice_of`` those that rank nobody better, and
    ``turned_away`` those that prefer it to their assignment. ``cutoff_rank`` is the rank it gives its partner.
    ``edges`` must include one-sided pairs.
    """
    proposer_keys = market_keys(edges, "proposer_id")
    acceptor_keys = market_keys(edges, "acceptor_id")
    proposer_edges = edges.filter("proposer_rank IS NOT NULL")
    proposer_ranks = (
        proposer_edges.groupBy(*proposer_keys)
        .agg(F.min("proposer_rank").alias("top_rank"))
        .join(
            matching.selectExpr(*proposer_keys, "proposer_rank AS partner_rank"),
            proposer_keys,
            "left",
        )
    )
    acceptors = prefs.filter(on_side(ACCEPTOR)).selectExpr(
        *market_keys(prefs), "agent_id AS acceptor_id"
    )
    cutoffs = matching.selectExpr(*acceptor_keys, "acceptor_rank AS cutoff_rank")
    return (
        union_by_name(
            join_groups(proposer_edges, proposer_ranks, proposer_keys),
            acceptors,
            cutoffs,
        )
        .groupBy(*acceptor_keys)
        .agg(
            F.expr("count(proposer_rank) AS listed_by"),
            F.expr("count_if(proposer_rank = top_rank) AS first_choice_of"),
            F.expr(
                "count(proposer_rank) - count_if(proposer_rank >= partner_rank) AS turned_away"
            ),
            F.expr("max(cutoff_rank) AS cutoff_rank"),
        )
    )


def unmatched_reasons(
    matching: DataFrame, edges: DataFrame, prefs: DataFrame
) -> DataFrame:
    """Return the ``entries`` and ``mutual_entries`` counts and a ``reason`` for each unmatched agent with a list.

    The reason is 'empty_list', 'not_listed_back', 'lost_tie' or 'outranked'. ``edges`` must include one-sided pairs.
    """
    keys = market_keys(prefs, *AGENT_KEYS)
    candidate_keys = market_keys(prefs, "side", "candidate_id")
    matched = pairs_to_entries(matching)
    winning_ranks = matched.withColumn("side", side_name(on_side(ACCEPTOR))).selectExpr(
        *market_keys(prefs, "side"),
        "agent_id AS candidate_id",
        "pref_rank AS winning_rank",
    )
    unmatched_entries = join_groups(
        pairs_to_entries(edges).filter("pref_rank IS NOT NULL"),
        matched.select(*keys),
        keys,
        "anti",
    )
    reason_sql = """CASE WHEN count(pref_rank) = 0 THEN 'empty_list'
                     WHEN count(rank_received) = 0 THEN 'not_listed_back'
                     WHEN any(rank_received = winning_rank) THEN 'lost_tie'
                     ELSE 'outranked' END AS reason"""
    return (
        union_by_name(
            join_groups(unmatched_entries, winning_ranks, candidate_keys, "left"),
            agents(prefs).join(matched, keys, "anti"),
        )
        .groupBy(*keys)
        .agg(
            F.count("pref_rank").alias("entries"),
            F.count("rank_received").alias("mutual_entries"),
            F.expr(reason_sql),
        )
    )


def compute_choice_distribution(
    pairings: Mapping[str, DataFrame], prefs: DataFrame
) -> DataFrame:
    """Count the ``agents`` and their ``share`` of a side per ``choice_no``, for each named ``pairing`` of one market.

    An agent's choice number is the dense rank of its best listed partner, or 0 if it has none.
    """
    flag_columns = {name: f"partner_{index}" for index, name in enumerate(pairings)}
    partner_dfs = [
        pairs_to_entries(pairings[name].select(*PAIR_KEYS, F.lit(True).alias(flag)))
        for name, flag in flag_columns.items()
    ]

    def compute_choice_numbers(df: DataFrame, agent_groups: Groups) -> DataFrame:
        aggregations = [
            F.min(name).alias(name)
            for name in ("pref_rank", "is_owner", *flag_columns.values())
        ]
        ranked = agent_groups.rank(
            df.groupBy(*ENTRY_KEYS).agg(*aggregations).filter("is_owner"),
            "pref_rank",
            "candidate_id",
        )
        best_choice_sql = "nvl(min(choice_no) FILTER (WHERE {} AND pref_rank IS NOT NULL), 0) AS choice_no"
        choice_structs = [
            F.struct(F.lit(name).alias("pairing"), F.expr(best_choice_sql.format(flag)))
            for name, flag in flag_columns.items()
        ]
        return ranked.groupBy(*AGENT_KEYS).agg(F.array(*choice_structs).alias("found"))

    flagged_prefs = prefs.withColumns(
        {"pref_rank": F.when(is_entry(), F.col("pref_rank")), "is_owner": F.lit(True)}
    )
    agent_choices = apply_per_list(
        union_by_name(flagged_prefs, *partner_dfs), compute_choice_numbers
    ).select("side", F.inline("found"))
    counts = agent_choices.groupBy("pairing", "side", "choice_no").agg(
        F.count("*").alias("agents")
    )
    # The window partitions stay small, because k distinct choice numbers require about k * k / 2 entries.
    return counts.withColumn(
        "share", F.expr("agents / sum(agents) OVER (PARTITION BY pairing, side)")
    )


def diff_matchings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the proposers whose partner differs between two matchings. ``outcome`` is 'gained', 'lost' or 'moved'."""
    keys = market_keys(old, "proposer_id")
    joined = old.selectExpr(*keys, "acceptor_id AS old_acceptor_id").join(
        new.selectExpr(*keys, "acceptor_id AS new_acceptor_id"), keys, "full"
    )
    outcome_sql = """CASE WHEN old_acceptor_id IS NULL THEN 'gained'
                      WHEN new_acceptor_id IS NULL THEN 'lost'
                      ELSE 'moved' END"""
    return joined.filter("NOT old_acceptor_id <=> new_acceptor_id").withColumn(
        "outcome", F.expr(outcome_sql)
    )
