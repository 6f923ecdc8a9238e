"""Policies for choosing among a market's stable matchings or trading stability for other objectives.

``edges`` should be materialized. Policies that evaluate several variants of the market give each variant
its own ``market_id`` and solve them all in a single run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import random_long
from pairloom.model import (
    MARKET_KEY,
    OPPOSITE_SIDE,
    PAIR_KEYS,
    RANK_COLUMNS,
    SIDES,
    is_mutual,
)
from pairloom.operators.audit import (
    PLACED_COLUMN,
    blocking_against,
    blocking_pairs,
    mark_placed,
)
from pairloom.operators.outcomes import assignments
from pairloom.operators.preferences import agents
from pairloom.plans.groups import (
    Groups,
    join_groups,
    max_group_size,
    single_row_df,
    union_by_name,
)
from pairloom.plans.scratch import ScratchTables, materialize
from pairloom.solvers.components import with_pieces
from pairloom.solvers.in_task import PIECE
from pairloom.solvers.shortlists import (
    SWEEPS_PER_EPOCH,
    optimal_matching,
    refused,
    compute_shortlists,
    iter_pruning_epochs,
)


def match_by_lottery(
    edges: DataFrame, prefs: DataFrame, draws: int, draw_key: int = 0
) -> DataFrame:
    """Run several tie-breaking lotteries and return each agent's ``lottery`` number and partner per ``draw``.

    ``best`` flags the earliest draw with the most pairs. The agent id is the last input to the hash, which
    is one-to-one on bigints, so lottery numbers are unique within a side.
    """

    def get_lottery_number(side: Column, id_column: str) -> Column:
        return random_long(F.lit(draw_key), "lottery", MARKET_KEY, side, id_column)

    if draws < 1:
        raise ValueError(f"there must be at least one draw, not {draws}")
    draw_ids = range(1, draws + 1)
    # Pairs pruned before tie-breaking are ruled out in every lottery, so all draws share this work.
    for progress in iter_pruning_epochs(edges, strict=False):
        if progress.turns >= SWEEPS_PER_EPOCH:
            break
    decided, undecided = (
        _replicate_per_market(df.select(*PAIR_KEYS, *RANK_COLUMNS), draw_ids)
        for df in (progress.decided(), progress.rest)
    )
    tiebreaks = {
        f"{OPPOSITE_SIDE[side]}_tiebreak": get_lottery_number(F.lit(side), f"{side}_id")
        for side in SIDES
    }
    matchings = union_by_name(decided, optimal_matching(undecided, **tiebreaks))
    pair_counts = dict(matchings.groupBy(MARKET_KEY).count().collect())
    best_draw = max(draw_ids, key=lambda draw: pair_counts.get(draw, 0))
    return assignments(
        matchings, _replicate_per_market(agents(prefs), draw_ids)
    ).select(
        F.col(MARKET_KEY).alias("draw"),
        "side",
        "agent_id",
        get_lottery_number(F.col("side"), "agent_id").alias("lottery"),
        "partner_id",
        (F.col(MARKET_KEY) == best_draw).alias("best"),
    )


def find_fair_matching(edges: DataFrame) -> DataFrame:
    """Return a stable matching with a low sum of both sides' ranks; finding the minimum is NP-hard with ties.

    Each agent breaks ties in favour of the candidate that ranks it best. Pruning then settles most pairs
    and leaves independent unresolved components. For each component, compute the proposer-optimal stable
    matching with acceptors limited to the first 1, 2, 3, 4, 6, 8, ... entries of their shortlists. These range
    from acceptor-optimal to proposer-optimal, and the one with the lowest rank sum is selected.
    """
    tiebreaks = {
        f"{OPPOSITE_SIDE[side]}_tiebreak": F.col(f"{side}_rank") for side in SIDES
    }
    remaining = compute_shortlists(
        edges.select(*PAIR_KEYS, *RANK_COLUMNS).withColumns(tiebreaks), strict=True
    )
    settled = remaining.filter("settled").select(*PAIR_KEYS, *RANK_COLUMNS)
    unsettled = remaining.filter("NOT settled").drop("settled")
    max_length = max_group_size(unsettled, ["acceptor_id"])
    if not max_length:
        return settled
    acceptors = Groups.sized(edges.sparkSession, ["acceptor_id"], max_length)
    unsettled = with_pieces(unsettled, ScratchTables()).withColumnRenamed(PIECE, "knot")
    placed = acceptors.number(
        unsettled, [*reversed(RANK_COLUMNS), "proposer_id"], "place", start=1
    )
    depths = sorted(
        {
            max_length,
            *(
                round(2 ** (step / 2))
                for step in range(math.ceil(2 * math.log2(max_length)))
            ),
        }
    )
    matchings = optimal_matching(
        materialize(
            _replicate_per_market(placed, depths).filter(f"place <= {MARKET_KEY}")
        )
    )

    # A depth that leaves any agent in the component unmatched is too restrictive to give a stable matching.
    sort_key = F.expr(
        f"struct(-count(*), sum(double(proposer_rank) + acceptor_rank), {MARKET_KEY}) AS merit"
    )
    best_depths = (
        matchings.groupBy("knot", MARKET_KEY)
        .agg(sort_key)
        .groupBy("knot")
        .agg(F.min_by(MARKET_KEY, "merit").alias(MARKET_KEY))
    )
    return settled.unionByName(
        join_groups(matchings, best_depths, ["knot", MARKET_KEY], "semi").select(
            *PAIR_KEYS, *RANK_COLUMNS
        )
    )


def find_almost_stable_matching(
    edges: DataFrame, share: float
) -> tuple[DataFrame, DataFrame]:
    """Return a matching blocked by at most ``share`` of the mutual pairs, along with its blocking pairs.

    Pruning stops once assigning each acceptor its best keen proposer meets the threshold. The check runs at
    fixed sweeps regardless of epoch length, so the result depends only on the preference lists and ``share``.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    max_blocking = math.floor(share * edges.filter(is_mutual()).count())
    for progress in iter_pruning_epochs(edges):
        should_check = (
            progress.turns % SWEEPS_PER_EPOCH == 0
            or progress.unchanged
            or not progress.size
        )
        if should_check and refused(progress) <= max_blocking:
            offers_by_acceptor = (
                progress.rows().filter("proposer_keen").groupBy("acceptor_id")
            )
            best_proposer = F.expr(
                "min(struct(acceptor_rank, proposer_id)).proposer_id AS proposer_id"
            )
            pairs = materialize(offers_by_acceptor.agg(best_proposer))
            blocking = materialize(blocking_pairs(pairs, edges))
            if blocking.count() <= max_blocking:
                break
    return pairs, blocking


def restabilize(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the proposer-optimal stable matching with ties broken in favour of current partners.

    If ``edges`` already has ``PLACED_COLUMN``, it is not recomputed.
    """
    marked = (
        edges
        if PLACED_COLUMN in edges.columns
        else materialize(mark_placed(edges, placed))
    )
    tiebreaks = {f"{side}_tiebreak": ~F.col("placed") for side in SIDES}
    return optimal_matching(
        marked.withColumnRenamed(PLACED_COLUMN, "placed"), **tiebreaks
    )


def classify_placement_changes(placed: DataFrame, restabilized: DataFrame) -> DataFrame:
    """Return the new partner and ``outcome`` (kept, moved, new or dropped) of each proposer in either input."""
    previously_placed = placed.select(
        "proposer_id", F.lit(True).alias("was_placed")
    ).distinct()
    outcome = """CASE WHEN placed THEN 'kept' WHEN acceptor_id IS NULL THEN 'dropped'
                      WHEN was_placed THEN 'moved' ELSE 'new' END AS outcome"""
    return restabilized.join(previously_placed, "proposer_id", "full").selectExpr(
        *PAIR_KEYS, outcome
    )


def match_remaining_agents(
    placed: DataFrame, confirmed: DataFrame, edges: DataFrame
) -> DataFrame:
    """Keep placements that are mutual, confirmed and one-to-one, and compute a stable matching for all other agents.

    The ``origin`` column is 'kept' or 'new'.
    """
    retained = placed.join(confirmed, PAIR_KEYS, "semi")
    for key in PAIR_KEYS:
        retained = join_groups(
            retained,
            placed.groupBy(key).count().filter("count > 1").select(key),
            [key],
            "anti",
        )
    retained = materialize(
        edges.filter(is_mutual()).join(retained, PAIR_KEYS, "semi").select(*PAIR_KEYS)
    )
    for key in PAIR_KEYS:
        edges = join_groups(edges, retained.select(key), [key], "anti")
    new_pairs = optimal_matching(materialize(edges)).selectExpr(
        *PAIR_KEYS, "'new' AS origin"
    )
    return retained.withColumn("origin", F.lit("kept")).unionByName(new_pairs)


def compute_shortlist_costs(edges: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Measure the cost of truncating proposers' lists to their top ``depth`` ranks, without splitting ties.

    Returns one row per depth with counts of proposer ``entries``, matched ``pairs``, and ``blocking`` pairs
    under the full lists. ``edges`` includes one-sided pairs, which also count toward a proposer's depth.
    """
    proposer_entries = edges.filter("proposer_rank IS NOT NULL")
    proposers = Groups.of(proposer_entries, ["proposer_id"])
    ranked = materialize(
        proposers.each(
            proposer_entries,
            lambda df, groups: groups.rank(df, "proposer_rank", "acceptor_id"),
        )
    )
    full_lists = _replicate_per_market(ranked, depths)
    truncated_lists = full_lists.filter(f"choice_no <= {MARKET_KEY}")
    matchings = optimal_matching(truncated_lists.drop("choice_no"))
    # Each matching is stable under its truncated lists, so only the removed entries can block it.
    blocking = blocking_against(
        full_lists.filter(f"choice_no > {MARKET_KEY}").drop("choice_no"), matchings
    )
    metric_dfs = {"entries": truncated_lists, "pairs": matchings, "blocking": blocking}
    all_depths = _replicate_per_market(single_row_df(edges.sparkSession), depths)
    combined = union_by_name(
        all_depths,
        *[
            df.select(MARKET_KEY, F.lit(1).alias(name))
            for name, df in metric_dfs.items()
        ],
    )
    return combined.groupBy(F.col(MARKET_KEY).alias("depth")).agg(
        *[F.count(name).alias(name) for name in metric_dfs]
    )


def _replicate_per_market(df: DataFrame, market_ids: Sequence[int]) -> DataFrame:
    return df.withColumn(MARKET_KEY, F.explode(F.lit(list(market_ids))))
