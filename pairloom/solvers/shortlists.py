"""Pruning-based stable matching, for results that do not depend on proposal order.

The ``proposer_keen`` and ``acceptor_keen`` flags mark an agent's unique best remaining candidate. That
candidate is never matched to anyone it ranks below the agent, so those pairs can be removed, which may
flag further pairs. Both sides are pruned together and the table shrinks geometrically, far faster than
with sequential proposals. With strict lists, each proposer's first remaining entry converges to its
partner in the proposer-optimal stable matching (Gusfield and Irving, *The Stable Marriage Problem*, 1989).

Ties are broken by ascending candidate id. If ``edges`` has a ``proposer_tiebreak`` or
``acceptor_tiebreak`` column, that side breaks ties by that column first, in ascending order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.model import (
    ACCEPTOR,
    OPPOSITE_SIDE,
    PROPOSER,
    SIDES,
    is_mutual,
    market_keys,
)
from pairloom.plans.groups import GroupTransform, Groups, join_groups
from pairloom.plans.scratch import materialize
from pairloom.plans.settings import get_max_stalled_rows
from pairloom.solvers import in_task, late_cuts
from pairloom.solvers.in_task import get_sort_columns
from pairloom.solvers.progress import SolverProgress

SWEEPS_PER_EPOCH = 2

# Per-column bit widths, large enough for the values of most pairs.
_COLUMN_BIT_WIDTHS = {
    "proposer_rank": 7,
    "acceptor_rank": 11,
    "proposer_keen": 2,
    "acceptor_keen": 2,
    "settled": 2,
}


def optimal_matching(edges: DataFrame, **tiebreaks: Column) -> DataFrame:
    """Return the rows of ``edges`` that form the proposer-optimal stable matching after tie-breaking.

    Prefer passing derived tiebreak columns as expressions, which are never shuffled or materialized.
    """
    final_progress = next(
        progress
        for progress in iter_pruning_epochs(edges, finish=in_task.admit, **tiebreaks)
        if not refused(progress)
    )
    return final_progress.rows().filter("proposer_keen").select(*edges.columns)


def optimal_matching_in_tasks(edges: DataFrame) -> DataFrame:
    """Compute ``optimal_matching`` for many markets that are each known to fit in a single task."""
    return in_task.apply_per_component(
        _init_pruning_flags(edges), in_task.admit
    ).select(*edges.columns)


def find_optimal_matchings(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the proposer-optimal and acceptor-optimal stable matchings from a single pruning run."""
    remaining = _prune_until_converged(edges, strict=True)
    proposer_optimal, acceptor_optimal = (
        remaining.filter(f"{side}_keen").select(*edges.columns) for side in SIDES
    )
    return proposer_optimal, acceptor_optimal


def match_with_seats(edges: DataFrame, seats: DataFrame) -> DataFrame:
    """Return the proposer-optimal stable assignment under the acceptor capacities in ``seats``.

    Capacity defaults to 1. ``seat_no`` numbers each acceptor's proposers in its order of preference.
    """
    keys = market_keys(edges, "acceptor_id")
    edges_with_capacity = (
        join_groups(edges, seats.select(*keys, "seats"), keys, "left")
        .fillna({"seats": 1})
        .filter("seats > 0")
    )
    matched = optimal_matching(materialize(edges_with_capacity)).select(*edges.columns)
    return Groups.of(matched, keys).number(
        matched, get_sort_columns(ACCEPTOR, edges.columns), "seat_no", start=1
    )


def compute_shortlists(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Return the mutual pairs that remain after pruning. No other pair can be in a stable matching.

    Ties are broken only if ``strict``. ``settled`` marks pairs whose agents have no other candidates left.
    """
    return _prune_until_converged(edges, strict).select(*edges.columns, "settled")


def iter_pruning_epochs(
    edges: DataFrame,
    strict: bool = True,
    finish: in_task.ArrowTransform | None = None,
    **tiebreaks: Column,
) -> Iterator[SolverProgress]:
    """Prune until convergence, yielding the progress after each epoch. ``finish`` handles stalled components.

    ``edges`` is scanned twice, so it should be materialized.
    """
    prune_steps = {
        side: partial(_prune_side, side=side, strict=strict) for side in SIDES
    }
    if "seats" in edges.columns:
        prune_steps[ACCEPTOR] = _prune_with_capacity
    if tiebreaks:
        prune_steps = {
            side: partial(_apply_with_tiebreaks, step=step, tiebreaks=tiebreaks)
            for side, step in prune_steps.items()
        }
    progress = SolverProgress(
        _init_pruning_flags(edges), "settled", bits=_COLUMN_BIT_WIDTHS
    )
    progress.by(PROPOSER, prune_steps[PROPOSER])
    can_prune_incrementally = finish is not None and not strict
    while True:
        progress.play_epoch(
            SWEEPS_PER_EPOCH - progress.turns % SWEEPS_PER_EPOCH,
            prune_steps[ACCEPTOR],
            prune_steps[PROPOSER],
        )
        # Ties leave much of a market permanently unsettled and connected, so defer splitting a large remainder.
        max_stalled_rows = get_max_stalled_rows(edges.sparkSession)
        if (
            can_prune_incrementally
            and progress.size > max_stalled_rows
            and not progress.unchanged
        ):
            if (
                progress.stalled
                and progress.shrunk_by
                <= len(SIDES) * SWEEPS_PER_EPOCH * max_stalled_rows
            ):
                progress.rest, converged = late_cuts.prune_incrementally(
                    progress.rest, progress.scratch
                )
                if converged:
                    progress.play_epoch(
                        1,
                        *[
                            partial(_settle_isolated_pairs, side=side)
                            for side in (ACCEPTOR, PROPOSER)
                        ],
                    )
                    yield progress
                    return
                can_prune_incrementally = False
                progress.by(PROPOSER, prune_steps[PROPOSER])
        elif finish is not None and not progress.unchanged:
            progress.finish_stalled_pieces(finish, **tiebreaks)
        yield progress
        if progress.unchanged or not progress.size:
            return


def refused(progress: SolverProgress) -> int:
    """Count the proposers in excess of their top-choice acceptor's capacity."""
    if not progress.size:
        return 0
    capacity_expr = "min(seats)" if "seats" in progress.rest.columns else "1"
    proposals_by_acceptor = progress.rest.filter("proposer_keen").groupBy(
        *market_keys(progress.rest, "acceptor_id")
    )
    return (
        proposals_by_acceptor.agg(
            F.expr(f"greatest(count(*) - {capacity_expr}, 0) AS excess")
        )
        .agg(F.sum("excess"))
        .first()[0]
        or 0
    )


def _prune_until_converged(edges: DataFrame, strict: bool) -> DataFrame:
    return (
        deque(
            iter_pruning_epochs(edges, strict, partial(in_task.shorten, strict=strict)),
            maxlen=1,
        )
        .pop()
        .rows()
    )


def _init_pruning_flags(edges: DataFrame) -> DataFrame:
    return edges.filter(is_mutual()).withColumns(
        columns(proposer_keen="false", acceptor_keen="false", settled="false")
    )


def _apply_with_tiebreaks(
    pairs: DataFrame, lists: Groups, step: GroupTransform, tiebreaks: dict[str, Column]
) -> DataFrame:
    return step(pairs.withColumns(tiebreaks), lists).drop(*tiebreaks)


def _settle_isolated_pairs(pairs: DataFrame, lists: Groups, side: str) -> DataFrame:
    """After convergence, settle pairs that are the only entry for both agents. Run for acceptors, then proposers."""
    is_isolated = "entries = 1" if side == ACCEPTOR else "entries = 1 AND settled"
    return (
        lists.attach(pairs, entries=F.count("*"))
        .withColumn("settled", F.expr(is_isolated))
        .drop("entries")
    )


def _prune_side(pairs: DataFrame, lists: Groups, side: str, strict: bool) -> DataFrame:
    """Truncate each list on one side below the best candidate whose top choice is its owner, and update the flags.

    If an input pair has both flags set, its competing pairs on the other side have already been pruned.
    """
    other_side = OPPOSITE_SIDE[side]
    sort_key = f"struct({', '.join(get_sort_columns(side, pairs.columns))})"
    rank_expr = sort_key if strict else f"{side}_rank"
    list_aggs = {
        "cutoff": f"min(IF({other_side}_keen, {rank_expr}, NULL))",
        "top": f"min({sort_key})",
    }
    is_top_choice = f"{other_side}_id = top.{other_side}_id"
    if not strict:
        # The best entry is untied if it also sorts first with the id order reversed.
        list_aggs["top"] = f"min(struct({rank_expr}, {other_side}_id))"
        list_aggs["top_reversed"] = f"min(struct({rank_expr}, ~{other_side}_id AS id))"
        is_top_choice += f" AND ~{other_side}_id = top_reversed.id"
    updates = {f"{side}_keen": is_top_choice}
    if "seats" not in pairs.columns:
        updates["settled"] = "proposer_keen AND acceptor_keen"
    pruned = lists.attach(pairs, **columns(**list_aggs)).filter(
        f"cutoff IS NULL OR {rank_expr} <= cutoff"
    )
    return pruned.withColumns(columns(**updates)).drop(*list_aggs)


def _prune_with_capacity(pairs: DataFrame, lists: Groups) -> DataFrame:
    """Truncate each acceptor's list where proposals fill its remaining capacity, and flag the entries within capacity.

    Pairs are settled only in this step, where the remaining capacity can be decremented.
    """
    proposal_indicator = "int(proposer_keen AND NOT settled)"
    ranked = lists.running(
        pairs,
        get_sort_columns(ACCEPTOR, pairs.columns),
        columns(place="int(NOT settled)", suitors=proposal_indicator),
    )
    updates = columns(
        settled="proposer_keen AND acceptor_keen",
        acceptor_keen="settled OR place <= seats",
        seats="seats - int(settling)",
    )
    return (
        lists.attach(
            ranked,
            **columns(
                settling="count_if(proposer_keen AND acceptor_keen AND NOT settled)"
            ),
        )
        .filter(f"settled OR suitors - {proposal_indicator} < seats")
        .withColumns(updates)
        .drop("place", "suitors", "settling")
    )
