"""Solve small independent components locally inside Spark tasks.

The final phase of matching consists of chains of single moves, each of which would cost a Spark stage.
A *component* is a market or, if the table has a ``PIECE`` column, a connected subgraph of one. Components
that have been counted and fall under the session's limit are distributed across tasks, where these
vectorized routines solve many of them at once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.model import ACCEPTOR, MARKET_KEY, OPPOSITE_SIDE, PROPOSER, SIDES
from pairloom.plans.groups import join_groups, max_group_size
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ArrowTransform = Callable[[pa.Table], pa.Table]

PIECE = "_piece"

# A task buffers whole components until it has this many rows.
_GATHER_ROWS = 100_000
_NOBODY = -1


def get_component_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a component."""
    return [name for name in (MARKET_KEY, PIECE) if name in df.columns]


def split_by_size(
    df: DataFrame, max_rows: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized table into components of at most ``max_rows`` rows and larger ones (None if absent)."""
    keys = get_component_keys(df)
    if max_group_size(df, keys) <= max_rows:
        return df, None
    oversized = scratch.write(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows)
    )
    return join_groups(df, oversized, keys, "anti"), scratch.write(
        join_groups(df, oversized, keys, "semi")
    )


def apply_per_component(df: DataFrame, transform: ArrowTransform) -> DataFrame:
    """Apply a schema-preserving Arrow transform to components that each fit in a task."""
    keys = get_component_keys(df)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for components in _rebatch_by_component(batches, keys):
            yield from transform(components).to_batches()

    # Components are compute-heavy for their size, so set the partition count explicitly to prevent coalescing.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(
        transform_partition, df.schema.toNullable()
    )


def run_remaining_rounds(state: pa.Table, passes: int) -> pa.Table:
    """Run a ``solvers.rounds`` state table to completion and return each proposer's final row.

    Only rounds with a scheduled offer are simulated, and only for the agents involved.
    """
    lists = _PreferenceArrays(state, PROPOSER, "pos")
    state, proposer, list_start, list_size = (
        state.take(lists.rows),
        lists.owner[lists.rows],
        lists.start,
        lists.length,
    )
    acceptor = _PreferenceArrays(state, ACCEPTOR).owner
    rank, pos, tie_pos, length, strikes, step, taken_at = (
        state[name].fill_null(0).to_numpy().astype(np.int64)
        for name in (
            "acceptor_rank",
            "pos",
            "tie_pos",
            "length",
            "strikes",
            "step",
            "taken_at",
        )
    )
    strikes[state["acceptor_rank"].is_null().to_numpy()] = passes
    clock = state["clock"].to_numpy()[list_start]
    skip = state["skip"].to_numpy()[list_start]
    held = np.flatnonzero(state["held"].to_numpy())
    acceptor_match, first_match_round = np.full((2, acceptor.max() + 1), _NOBODY)
    acceptor_match[acceptor[held]], first_match_round[acceptor[held]] = (
        held,
        taken_at[held],
    )
    # Per-proposer cursors: the number of turns used, and the number of leading entries known to be taken.
    turn_cursor = np.zeros_like(list_start)
    free_cursor = np.zeros_like(list_start)

    def get_next_entry(agents: np.ndarray) -> np.ndarray:
        return list_start[agents] + turn_cursor[agents] % list_size[agents]

    def is_entry_exhausted(agents: np.ndarray) -> np.ndarray:
        return (
            strikes[get_next_entry(agents)] > turn_cursor[agents] // list_size[agents]
        )

    def is_taken(agents: np.ndarray) -> np.ndarray:
        return (
            acceptor_match[acceptor[list_start[agents] + free_cursor[agents]]]
            != _NOBODY
        )

    def find_free_ties(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of entries tied with a free acceptor's entry, and that entry (or the original if none)."""
        agents = proposer[rows]
        free_rows = np.where(
            found := _advance_cursors(free_cursor, list_size, agents, is_taken),
            list_start[agents] + free_cursor[agents],
            rows,
        )
        found &= tie_pos[free_rows] == tie_pos[rows]
        return found, np.where(found, free_rows, rows)

    waiting = np.setdiff1d(proposer, proposer[held])
    max_turns = passes * list_size
    while len(
        waiting := waiting[
            _advance_cursors(turn_cursor, max_turns, waiting, is_entry_exhausted)
        ]
    ):
        # Schedule each waiting proposer's next offer and process those due earliest.
        targets_free, rows = find_free_ties(get_next_entry(waiting))
        out_of_turn = (strikes[rows] == 0) & (skip[waiting] > pos[rows])
        step[rows] = np.where(
            targets_free,
            tie_pos[rows],
            strikes[rows] * length[rows] + pos[rows] + out_of_turn,
        )
        due_round = clock[waiting] + step[rows]
        current_round = due_round.min()
        offers = rows[due_round == current_round]

        # Each acceptor that received an offer keeps the best of its new offers and current partner.
        partners = np.unique(acceptor_match[acceptor[offers]])
        candidates = np.concatenate([offers, partners[partners != _NOBODY]])
        is_new = np.arange(len(candidates)) < len(offers)
        has_free_tie = ~is_new & find_free_ties(candidates)[0]
        order = np.lexsort(
            (
                proposer[candidates],
                is_new,
                -strikes[candidates],
                rank[candidates],
                has_free_tie,
                acceptor[candidates],
            )
        )
        candidates = candidates[order]
        has_free_tie = has_free_tie[order]
        is_accepted = _mark_group_starts(acceptor[candidates])
        was_free = acceptor_match[acceptor[candidates]] == _NOBODY
        acceptor_match[acceptor[candidates[is_accepted]]] = candidates[is_accepted]
        first_match_round[acceptor[candidates[was_free]]] = current_round

        # Update the clocks of the rejected proposers and requeue them.
        rejected = candidates[~is_accepted]
        is_exempt = (passes > 1) & (has_free_tie | was_free)[~is_accepted]
        clock[proposer[rejected]] = current_round - step[rejected] + is_exempt
        penalized = rejected[~is_exempt]
        strikes[penalized] += 1
        np.maximum.at(skip, proposer[penalized], pos[penalized])
        waiting = np.concatenate(
            [waiting[due_round != current_round], proposer[rejected]]
        )

    held = acceptor_match[acceptor_match != _NOBODY]
    final_rows = list_start.copy()
    exit_round = clock + passes * length[list_start] - 1
    final_rows[proposer[held]], exit_round[proposer[held]] = (
        held,
        first_match_round[acceptor[held]],
    )
    return _replace_columns(
        state.take(final_rows),
        held=acceptor_match[acceptor[final_rows]] == final_rows,
        exit_round=exit_round,
    )


def get_sort_columns(side: str, names: Sequence[str], strict: bool = True) -> list[str]:
    """Return the pair table columns that order one side's preference lists."""
    sort_columns = [f"{side}_rank", f"{side}_tiebreak", f"{OPPOSITE_SIDE[side]}_id"]
    return (
        [name for name in sort_columns if name in names] if strict else sort_columns[:1]
    )


def admit(pairs: pa.Table) -> pa.Table:
    """Return the proposer-optimal stable matching after tie-breaking, using ``seats`` as acceptor capacity if present."""
    proposers, acceptors = (
        _PreferenceArrays(pairs, side, *get_sort_columns(side, pairs.column_names))
        for side in SIDES
    )
    capacity = (
        pairs["seats"].to_numpy()
        if "seats" in pairs.column_names
        else np.ones(len(pairs))
    )
    held = np.zeros(len(pairs), bool)
    offer_counts = np.zeros_like(proposers.start)
    unmatched = np.arange(len(offer_counts))
    while len(
        unmatched := unmatched[offer_counts[unmatched] < proposers.length[unmatched]]
    ):
        offers = proposers.rows[proposers.start[unmatched] + offer_counts[unmatched]]
        offer_counts[unmatched] += 1
        held[offers] = True
        rows = acceptors.entries(acceptors.owner[offers])
        candidates = rows[held[rows]]
        rejected = candidates[
            _get_positions_in_group(acceptors.owner[candidates]) >= capacity[candidates]
        ]
        held[rejected] = False
        unmatched = proposers.owner[rejected]
    return _replace_columns(pairs, proposer_keen=held).filter(held)


def shorten(pairs: pa.Table, strict: bool) -> pa.Table:
    """Prune pairs to a fixed point and return the remaining rows with the ``solvers.shortlists`` flags set."""
    lists = {
        side: _PreferenceArrays(
            pairs, side, *get_sort_columns(side, pairs.column_names, strict)
        )
        for side in SIDES
    }
    is_active, flags = np.ones(len(pairs), bool), {}
    # Truncating a list does not change its top choice, so one side can finish before the other starts.
    for side, other_side in (SIDES, SIDES[::-1]):
        own_lists = lists[side]
        other_lists = lists[other_side]
        is_keen = np.zeros(len(pairs), bool)
        cutoff = np.full(len(other_lists.start), len(pairs))
        changed_agents = own_lists.owner
        while len(changed_agents):
            rows = own_lists.entries(changed_agents)
            rows = rows[is_active[rows]]
            unique_top_rows = rows[
                _mark_group_starts(own_lists.owner[rows])
                & np.roll(_mark_group_starts(own_lists.tie[rows]), -1)
            ]
            is_keen[unique_top_rows] = True
            np.minimum.at(
                cutoff,
                other_lists.owner[unique_top_rows],
                other_lists.tie[unique_top_rows],
            )
            competing = other_lists.entries(other_lists.owner[unique_top_rows])
            pruned = competing[
                is_active[competing]
                & (other_lists.tie[competing] > cutoff[other_lists.owner[competing]])
            ]
            is_active[pruned] = False
            changed_agents = own_lists.owner[pruned]
        flags[f"{side}_keen"] = is_keen
    has_single_entry = [
        np.bincount(side.owner, is_active)[side.owner] == 1 for side in lists.values()
    ]
    return _replace_columns(
        pairs, **flags, settled=np.logical_and(*has_single_entry)
    ).filter(is_active)


def augment(pairs: pa.Table) -> pa.Table:
    """Return a maximum matching, found by growing disjoint alternating trees from the unmatched proposers.

    When several trees reach an acceptor at once, ``luck`` breaks the tie so that no single tree takes every acceptor.
    """
    proposers = _PreferenceArrays(pairs, PROPOSER)
    acceptors = _PreferenceArrays(pairs, ACCEPTOR, "luck")
    proposer = proposers.owner
    acceptor = acceptors.owner
    proposer_match = np.full(len(proposers.start), _NOBODY)
    acceptor_match = np.full(len(acceptors.start), _NOBODY)
    while True:
        frontier = np.flatnonzero(proposer_match == _NOBODY)
        root = np.arange(len(proposer_match))
        parent_edge = np.full_like(acceptor_match, _NOBODY)
        path_end = np.full_like(proposer_match, _NOBODY)
        while len(frontier):
            rows = proposers.entries(frontier)
            rows = rows[np.argsort(acceptors.tie[rows])]
            rows = rows[
                _mark_group_starts(acceptor[rows])
                & (parent_edge[acceptor[rows]] == _NOBODY)
            ]
            parent_edge[acceptor[rows]] = rows
            end_rows = rows[acceptor_match[acceptor[rows]] == _NOBODY]
            path_end[root[proposer[end_rows]]] = end_rows
            rows = rows[path_end[root[proposer[rows]]] == _NOBODY]
            frontier = proposer[acceptor_match[acceptor[rows]]]
            root[frontier] = root[proposer[rows]]
        if (path_end == _NOBODY).all():
            return pairs.take(proposer_match[proposer_match != _NOBODY])
        rows = path_end[path_end != _NOBODY]
        while len(rows):
            previous_match = proposer_match[proposer[rows]]
            proposer_match[proposer[rows]] = acceptor_match[acceptor[rows]] = rows
            rows = parent_edge[acceptor[previous_match[previous_match != _NOBODY]]]


class _PreferenceArrays:
    """One side's preference lists as arrays, with agents indexed from 0 in id order.

    ``rows`` holds row indices grouped by agent, best first; ``start`` and ``length`` give each agent's slice.
    For each row, ``owner`` is its agent index and ``tie`` is a dense rank that is equal within a tie and
    increases along the list.
    """

    def __init__(self, table: pa.Table, side: str, *order_by: str) -> None:
        agent_keys = [
            name for name in (MARKET_KEY, f"{side}_id") if name in table.column_names
        ]
        keys = table.select([*agent_keys, *order_by]).combine_chunks()
        self.rows = (
            pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
            .to_numpy()
            .astype(int)
        )
        sorted_columns = [column.to_numpy()[self.rows] for column in keys.columns]
        is_list_start = _mark_group_starts(*sorted_columns[: len(agent_keys)])
        self.start = np.flatnonzero(is_list_start)
        self.length = np.diff(self.start, append=len(table))
        self.owner, self.tie = np.empty((2, len(table)), int)
        self.owner[self.rows], self.tie[self.rows] = (
            is_list_start.cumsum() - 1,
            _mark_group_starts(*sorted_columns).cumsum(),
        )

    def entries(self, agents: np.ndarray) -> np.ndarray:
        """Return the row indices of the given agents' lists in order, ignoring duplicate agents."""
        agents = np.unique(agents)
        owners = agents.repeat(self.length[agents])
        return self.rows[self.start[owners] + _get_positions_in_group(owners)]


def _mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted columns that differ from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _get_positions_in_group(values: np.ndarray) -> np.ndarray:
    """Return each sorted value's zero-based position within its group of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(index * _mark_group_starts(values))


def _advance_cursors(
    cursor: np.ndarray, end: np.ndarray, agents: np.ndarray, should_skip: Callable
) -> np.ndarray:
    """Advance the agents' cursors in place while ``should_skip`` holds. Return a mask of those that stop before ``end``."""
    active = agents
    while len(active := active[cursor[active] < end[active]]) and len(
        active := active[should_skip(active)]
    ):
        cursor[active] += 1
    return cursor[agents] < end[agents]


def _replace_columns(table: pa.Table, **values: np.ndarray) -> pa.Table:
    for name, column in values.items():
        table = table.set_column(
            table.column_names.index(name), name, pa.array(column, table[name].type)
        )
    return table


def _rebatch_by_component(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by component into tables that end on component boundaries."""
    buffered = []
    for batch in batches:
        if sum(map(len, buffered)) >= _GATHER_ROWS:
            last_start = np.flatnonzero(
                _mark_group_starts(
                    *[batch[name].to_numpy(zero_copy_only=False) for name in keys]
                )
            )[-1]
            if last_start or not batch.select(keys)[:1].equals(
                buffered[-1].select(keys)[-1:]
            ):
                yield pa.Table.from_batches([*buffered, batch[:last_start]])
                buffered, batch = [], batch[last_start:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
