"""Recommend candidates that an agent could add to its list. ``prefs`` holds the lists of one side.

Agents who list the same candidates are clustered into communities by label propagation (Raghavan, Albert and
Kumara, 2007). Each agent is recommended its community's most popular candidates, with global popularity as a
fallback. Agents are never compared pairwise, so the cost is linear in the number of entries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import uniform
from pairloom.operators.preferences import entries, apply_per_list
from pairloom.plans.groups import Groups, join_groups, detect_skew, union_by_name
from pairloom.plans.scratch import ScratchTables, materialize

LISTING_KEYS = ["agent_id", "candidate_id"]


def detect_communities(
    listings: DataFrame, passes: int = 2, seed_size: int = 100
) -> DataFrame:
    """Return each agent's ``community``. ``listings`` must be materialized and deduplicated."""
    return (
        with_communities(listings, passes, seed_size)
        .select("agent_id", "community")
        .distinct()
    )


def with_communities(
    listings: DataFrame, passes: int = 2, seed_size: int = 100
) -> DataFrame:
    """Return a copy of the materialized, deduplicated ``listings`` with each agent's ``community`` added.

    Candidates listed about ``seed_size`` times get the highest seed weight. In later passes a candidate's vote is
    weighted by how strongly its listers agree, so globally popular candidates do not merge communities. Labels
    are stored on the listing rows, so each pass shuffles once by candidate and once by agent.
    """
    scratch = ScratchTables()
    _, (agent_groups, candidate_groups) = detect_skew(
        listings, [[name] for name in LISTING_KEYS], scratch
    )
    for vote_fn in [
        partial(_seed_votes, seed_size=seed_size),
        *[_propagate_votes] * passes,
    ]:
        votes = candidate_groups.each(listings, vote_fn)
        listings = scratch.write(
            agent_groups.each(
                scratch.write(votes) if agent_groups.hot else votes, _assign_communities
            )
        )
        scratch.keep_only(listings)
    return listings


def suggest(prefs: DataFrame, places: int = 10) -> DataFrame:
    """Recommend up to ``places`` new candidates per agent with a non-empty list, ranked by 1-based ``place``."""
    if places < 1:
        raise ValueError(f"places must be at least 1, not {places}")
    listings = materialize(
        apply_per_list(prefs, lambda df, _: entries(df).select(*LISTING_KEYS))
    )
    agent_groups = Groups.of(listings, ["agent_id"])
    labeled_df = with_communities(listings)
    community_recs = materialize(
        _top_unlisted_candidates(
            labeled_df, _rank_community_candidates(labeled_df), agent_groups, places
        )
    )

    # Fall back to the global ranking for agents whose community has too few candidates.
    rec_counts_df = (
        union_by_name(listings, community_recs)
        .groupBy("agent_id")
        .agg(F.count("place").alias("filled"))
    )
    underfilled_df = materialize(rec_counts_df.filter(F.col("filled") < places))
    excluded_df = join_groups(
        listings.union(community_recs.select(*LISTING_KEYS)),
        underfilled_df,
        ["agent_id"],
        "semi",
    )
    global_community = {"community": F.lit(0)}
    fallback_recs = _top_unlisted_candidates(
        excluded_df.withColumns(global_community),
        _rank_community_candidates(listings.withColumns(global_community)),
        agent_groups,
        places,
    )
    fallback_recs = fallback_recs.join(underfilled_df, "agent_id").selectExpr(
        "agent_id", "int(filled + place) AS place", "candidate_id"
    )
    return community_recs.unionByName(fallback_recs.filter(F.col("place") <= places))


def evaluate_recall(suggestions: DataFrame, holdout_prefs: DataFrame) -> DataFrame:
    """Return one row with the number of held-out entries (``hidden``) and the recall on them (``recovered``)."""
    suggested_df = suggestions.select(*LISTING_KEYS, "place")
    joined_df = entries(holdout_prefs).join(suggested_df, LISTING_KEYS, "left")
    return joined_df.selectExpr(
        "count(*) AS hidden", "try_divide(count(place), count(*)) AS recovered"
    )


def _top_community(votes: str) -> Column:
    """Return the community with the highest integer vote total, breaking ties by a hash of its label."""
    return F.max_by(
        "community", F.col(votes) + uniform(F.lit(0), "election", "community")
    )


def _build_votes(listings: DataFrame, community_col: str, weight_sql: str) -> DataFrame:
    """Build one vote per listing. Weights are scaled to integers so that sums do not depend on row order."""
    return listings.selectExpr(
        *LISTING_KEYS,
        f"{community_col} AS community",
        f"bigint(({weight_sql}) * 1000) AS weight",
    )


def _seed_votes(listings: DataFrame, listers: Groups, seed_size: int) -> DataFrame:
    """Build the initial votes, using each candidate's ID as its community label."""
    counts_df = listers.attach(listings, listers=F.count("*"))
    return _build_votes(
        counts_df, "candidate_id", f"listers / (1 + pow(listers / {seed_size}, 2))"
    )


def _propagate_votes(listings: DataFrame, listers: Groups) -> DataFrame:
    """Build each candidate's votes for the most common community among the agents that list it."""
    support_df = listers.within("community").attach(listings, support=F.count("*"))
    top_community_df = listers.attach(
        support_df,
        leader=_top_community("support"),
        most=F.max("support"),
        listers=F.count("*"),
    )
    return _build_votes(top_community_df, "leader", "(most - 0.9D) / (listers + 2)")


def _assign_communities(votes: DataFrame, lists: Groups) -> DataFrame:
    """Assign each agent to the community with the highest total vote weight in its list."""
    totals_df = lists.within("community").attach(votes, total=F.sum("weight"))
    return lists.attach(totals_df, leader=_top_community("total")).selectExpr(
        *LISTING_KEYS, "leader AS community"
    )


def _rank_community_candidates(listings: DataFrame) -> DataFrame:
    """Rank each community's candidates by descending listing count, storing the position in ``pos``."""
    counts_df = materialize(listings.groupBy("community", "candidate_id").count())
    return materialize(
        Groups.of(counts_df, ["community"])
        .number(counts_df, [F.desc("count"), "candidate_id"])
        .drop("count")
    )


def _top_unlisted_candidates(
    listings: DataFrame, rankings_df: DataFrame, lists: Groups, places: int
) -> DataFrame:
    """Return each agent's top ``places`` unlisted candidates from its community's ranking.

    Positions are computed directly instead of by scanning the ranking: the n-th unlisted candidate is at position
    n plus the number of listed candidates preceded by at most n unlisted ones.
    """
    ranked_df = lists.number(
        join_groups(listings, rankings_df, ["community", "candidate_id"]),
        ["pos"],
        "listed_before",
    )
    positions = F.array(
        *[F.expr(f"{n} + count_if(pos - listed_before <= {n})") for n in range(places)]
    )
    positions_df = (
        ranked_df.groupBy("agent_id", "community")
        .agg(positions.alias("positions"))
        .selectExpr("agent_id", "community", "posexplode(positions) AS (n, pos)")
    )
    return join_groups(positions_df, rankings_df, ["community", "pos"]).selectExpr(
        "agent_id", "n + 1 AS place", "candidate_id"
    )
