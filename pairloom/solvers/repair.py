"""Incrementally repair a published stable matching, at a cost that scales with the edits rather than the market.

An edit can only invalidate its own pair, and can only create blocking pairs that involve its agents or their
partners. The agents in these *faults* and their partners form a *region*, which is rematched while all other
pairs stay fixed. The region then expands to include outside agents in blocking pairs, until none remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairloom.model import AGENT_KEYS, PAIR_KEYS, RANK_COLUMNS, is_mutual
from pairloom.operators.audit import PLACED_COLUMN, blocking_against
from pairloom.operators.preferences import pairs_to_entries, split_ids_by_side
from pairloom.plans.groups import join_groups, semi_join_any, union_by_name
from pairloom.plans.scratch import materialize
from pairloom.solvers.policies import restabilize
from pairloom.sources.stored_lists import PreferenceStore
from pairloom.sources.stored_matching import MatchingStore

# Once the edits or region cover this fraction of all pairs, a full scan costs no more than keyed lookups.
_WIDE = 0.1
# An edit affects its own pair and the published pair of each of its two agents.
_PAIRS_PER_EDIT = 3


def repair_matching(
    matching: MatchingStore, pref_store: PreferenceStore, edited: DataFrame
) -> None:
    """Repair and publish a matching that was stable before the ``edited`` preference pairs changed.

    Ties are broken in favour of current partners. If the edits caused no faults, nothing is solved or written.
    """
    full_scan_threshold = _WIDE * pref_store.stored_rows()
    if _PAIRS_PER_EDIT * edited.count() > full_scan_threshold:
        _repair_full_market(matching, pref_store)
        return
    faults = _faults(matching, pref_store, edited.select(*PAIR_KEYS))
    if faults.isEmpty():
        return
    region = _RepairRegion(matching, pref_store, _get_pair_agents(faults))
    extra_hops = 0
    while region.size <= full_scan_threshold:
        pairs = restabilize(region.old_pairs, region.inner_edges()).select(
            *PAIR_KEYS, *RANK_COLUMNS
        )
        blocking = materialize(
            blocking_against(
                region.edges, union_by_name(pairs, region.neighbours_pairs())
            )
        )
        if blocking.isEmpty():
            matching.change_to(pairs, instead_of=region.old_pairs)
            return
        region = region.with_members_of(blocking)
        # Reassignment chains can be long, so double the expansion distance after each failed attempt.
        for _ in range(extra_hops):
            if (
                region.size > full_scan_threshold
                or (potential_blocking := region.tempted_neighbours()).isEmpty()
            ):
                break
            region = region.with_members_of(potential_blocking)
        extra_hops = 2 * extra_hops + 1
    _repair_full_market(matching, pref_store)


def _repair_full_market(matching: MatchingStore, pref_store: PreferenceStore) -> None:
    """Scan the whole market once and recompute the matching if there are invalid or blocking pairs."""
    pairs = materialize(matching.pairs())
    marked = materialize(
        pref_store.per_proposer(
            lambda df, _: df.filter(is_mutual() | df[PLACED_COLUMN]), pairs
        )
    )
    edges = marked.filter(is_mutual())
    invalid_pairs = marked.filter(~is_mutual())
    if (
        not invalid_pairs.isEmpty()
        or not blocking_against(edges, edges.filter(PLACED_COLUMN)).isEmpty()
    ):
        matching.change_to(restabilize(pairs, edges), instead_of=pairs)


class _RepairRegion:
    """A set of agents and their partners, with their ``old_pairs``, mutual ``edges`` and edge count (``size``)."""

    def __init__(
        self, matching: MatchingStore, pref_store: PreferenceStore, agents: DataFrame
    ) -> None:
        self._matching, self._lists = matching, pref_store
        self.old_pairs = materialize(matching.pairs(*split_ids_by_side(agents)))
        self._agents = materialize(
            union_by_name(agents, _get_pair_agents(self.old_pairs)).distinct()
        )
        self.edges = materialize(
            pref_store.edges(*split_ids_by_side(self._agents)).filter(is_mutual())
        )
        self.size = self.edges.count()

    def with_members_of(self, pairs: DataFrame) -> _RepairRegion:
        return _RepairRegion(
            self._matching,
            self._lists,
            union_by_name(self._agents, _get_pair_agents(pairs)),
        )

    def inner_edges(self) -> DataFrame:
        proposers, acceptors = split_ids_by_side(self._agents)
        return semi_join_any(semi_join_any(self.edges, proposers), acceptors)

    def neighbours_pairs(self) -> DataFrame:
        """Return the published pairs, with ranks, of outside agents adjacent to the region."""
        return _get_valid_published_pairs(self._matching, self._lists, self.edges).join(
            self.old_pairs, PAIR_KEYS, "anti"
        )

    def tempted_neighbours(self) -> DataFrame:
        """Return the edges to outside agents who prefer the region's agent to their current assignment."""
        boundary_edges = join_groups(
            self.edges, self.inner_edges().select(*PAIR_KEYS), PAIR_KEYS, "anti"
        )
        return materialize(blocking_against(boundary_edges, self.neighbours_pairs()))


def _faults(
    matching: MatchingStore, pref_store: PreferenceStore, edited: DataFrame
) -> DataFrame:
    """Return the published pairs that are no longer mutual, plus any blocking pairs."""
    edited_matches = materialize(
        matching.pairs(edited.select("proposer_id")).join(
            edited.distinct(), PAIR_KEYS, "semi"
        )
    )
    affected = materialize(
        pref_store.edges(
            edited, *[edited_matches.select(key) for key in PAIR_KEYS]
        ).filter(is_mutual())
    )
    blocking = blocking_against(
        affected, _get_valid_published_pairs(matching, pref_store, affected)
    )
    return materialize(
        union_by_name(
            edited_matches.join(affected, PAIR_KEYS, "anti"),
            blocking.select(*PAIR_KEYS),
        )
    )


def _get_valid_published_pairs(
    matching: MatchingStore, pref_store: PreferenceStore, edges: DataFrame
) -> DataFrame:
    """Return the published pairs that share an agent with ``edges`` and are still mutual, with their current ranks."""
    pairs = materialize(matching.pairs(*[edges.select(key) for key in PAIR_KEYS]))
    return materialize(pref_store.edges(pairs).filter(is_mutual()))


def _get_pair_agents(pairs: DataFrame) -> DataFrame:
    return pairs_to_entries(pairs.select(*PAIR_KEYS)).select(*AGENT_KEYS)
