"""Incremental pruning for a large table of tied preference lists that has nearly stopped shrinking.

This avoids shuffling the full table at every step. Only an agent that has just lost a pair can have become
*keen* (left with a unique top choice), so each step uses size-bounded broadcast joins to look up those agents'
lists and then the lists of their top choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.model import OPPOSITE_SIDE, PAIR_KEYS, SIDES, market_keys
from pairloom.plans.groups import join_groups, union_by_name
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import get_max_stalled_rows

# Longer pruning chains are left to the in-task component solvers.
_MAX_STEPS = 64


def prune_incrementally(
    pairs: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, bool]:
    """Prune a materialized table without breaking ties. Return the remaining pairs and whether pruning converged.

    Stops early after a step that prunes too many pairs to broadcast.
    """
    broadcast_limit = get_max_stalled_rows(pairs.sparkSession)
    keys = market_keys(pairs, *PAIR_KEYS)
    remaining, pruned, excluded, excluded_count = pairs, None, None, 0
    for _ in range(_MAX_STEPS):
        pruned = scratch.write(
            union_by_name(
                *[_find_prunable_pairs(remaining, side, pruned) for side in SIDES]
            ).distinct()
        )
        if not (pruned_count := pruned.count()):
            return remaining, True
        if excluded_count + pruned_count > broadcast_limit:
            remaining = pairs = scratch.write(
                _exclude_pairs(
                    remaining,
                    F.broadcast(pruned) if pruned_count <= broadcast_limit else pruned,
                    keys,
                )
            )
            excluded, excluded_count = None, 0
            if pruned_count > broadcast_limit:
                break
        else:
            excluded = (
                pruned
                if excluded is None
                else scratch.write(union_by_name(excluded, pruned))
            )
            excluded_count = excluded_count + pruned_count
            remaining = _exclude_pairs(pairs, F.broadcast(excluded), keys)
    return remaining, False


def _exclude_pairs(pairs: DataFrame, excluded: DataFrame, keys: list[str]) -> DataFrame:
    return pairs.join(excluded, keys, "anti").select(*pairs.columns)


def _find_prunable_pairs(
    pairs: DataFrame, side: str, last_pruned: DataFrame | None
) -> DataFrame:
    """Return the pairs ruled out by one side's keen agents, checking only agents in ``last_pruned`` if given."""
    other_side = OPPOSITE_SIDE[side]
    agent_keys = market_keys(pairs, f"{side}_id")
    candidate_keys = market_keys(pairs, f"{other_side}_id")
    lists = (
        pairs
        if last_pruned is None
        else pairs.join(
            F.broadcast(last_pruned.select(*agent_keys)), agent_keys, "semi"
        )
    )
    # The top choice is unique if it also sorts first with the id order reversed.
    top_choices = lists.groupBy(*agent_keys).agg(
        F.expr(f"min(struct({side}_rank, {other_side}_id, {other_side}_rank)) AS top"),
        F.expr(f"min(struct({side}_rank, ~{other_side}_id AS id)) AS top_reversed"),
    )
    unique_top_choices = top_choices.filter(
        f"top.{other_side}_id = ~top_reversed.id"
    ).select(*market_keys(pairs), "top.*")
    cutoffs = unique_top_choices.groupBy(*candidate_keys).agg(
        F.min(f"{other_side}_rank").alias("cutoff")
    )
    with_cutoffs = (
        join_groups(pairs, cutoffs, candidate_keys)
        if last_pruned is None
        else pairs.join(F.broadcast(cutoffs), candidate_keys)
    )
    return with_cutoffs.filter(f"{other_side}_rank > cutoff").select(
        *market_keys(pairs, *PAIR_KEYS)
    )
