"""Exact and approximate maximum-cardinality matching, ignoring ranks.

Uses the auction algorithm (Bertsekas, 1988). Each unmatched bidder bids for its cheapest candidate, and a
candidate is assigned to the bidder whose second-best option is most expensive. A price is then a lower bound
on the number of bidders that must be reassigned to free the candidate.

Prices also certify the approximation ratio. For any level of 1 or more, the candidates priced at or above it
and the bidders with an option below it form a vertex cover, whose size is an upper bound on the size of any
matching. The auction stops when its matching reaches the requested fraction of the smallest such cover.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.model import ACCEPTOR, PAIR_KEYS, PROPOSER, is_mutual, market_keys
from pairloom.operators.preferences import agents, pairs_to_entries, swap_sides
from pairloom.plans.groups import Groups, union_by_name
from pairloom.plans.scratch import materialize
from pairloom.solvers import in_task
from pairloom.solvers.progress import SolverProgress

ROUNDS_PER_EPOCH = 3

# Price of a candidate whose current bidder has no alternative. Such a pair belongs to some maximum matching.
_INFINITE_PRICE = 2**30

# Tiebreaker for equal options. Hashes do not compress, so it is recomputed after each shuffle.
_LUCK = "hash(proposer_id, acceptor_id)"
_SWAPPED_LUCK = "hash(acceptor_id, proposer_id)"
# Bit widths for column packing, large enough for the values of most pairs.
_COLUMN_BIT_WIDTHS = {
    "price": 5,
    "bid": 5,
    "cheapest": 5,
    "demand": 12,
    "held": 2,
    "free": 2,
}


def find_maximum_matching(edges: DataFrame, share: float = 1.0) -> DataFrame:
    """Return a maximal matching whose size is at least ``share`` of the maximum.

    The result depends only on the preference lists and ``share``. With multiple markets, the bound applies to their total.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    return _run_auction_from_smaller_side(_pairs(edges), share)


def any_largest_matching(edges: DataFrame) -> DataFrame:
    """Return an arbitrary maximum matching, for when only its size matters. Stalled components are solved in tasks."""
    return _run_auction_from_smaller_side(_pairs(edges), 1.0, in_task.augment)


def maximum_matching_in_tasks(edges: DataFrame) -> DataFrame:
    """Return a maximum matching per market. Each market must fit in a single task."""
    return in_task.apply_per_component(
        _pairs(edges).withColumn("luck", F.expr(_LUCK)), in_task.augment
    ).drop("luck")


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.filter(is_mutual()).select(*market_keys(edges, *PAIR_KEYS))


def _run_auction_from_smaller_side(
    pairs: DataFrame, share: float, local_solver: in_task.ArrowTransform | None = None
) -> DataFrame:
    """Run the auction with the smaller side bidding, since surplus bidders would keep placing futile bids."""
    agent_counts = dict(
        agents(pairs_to_entries(pairs)).groupBy("side").count().collect()
    )
    if agent_counts.get(PROPOSER, 0) <= agent_counts.get(ACCEPTOR, 0):
        return _run_auction(pairs, share, local_solver, _LUCK).select(
            *market_keys(pairs, *PAIR_KEYS)
        )
    return swap_sides(
        _run_auction(swap_sides(pairs), share, local_solver, _SWAPPED_LUCK)
    ).select(*market_keys(pairs, *PAIR_KEYS))


def _run_auction(
    pairs: DataFrame,
    share: float,
    local_solver: in_task.ArrowTransform | None,
    luck: str,
) -> DataFrame:
    """Run the auction with proposers bidding. The bound is checked at fixed rounds, regardless of epoch length."""
    progress = SolverProgress(
        pairs.withColumns(columns(price="0", held="false")),
        f"price = {_INFINITE_PRICE}",
        bits=_COLUMN_BIT_WIDTHS,
    )
    progress.by(
        ACCEPTOR, lambda df, acceptors: acceptors.attach(df, demand=F.count("*"))
    )
    bid_step = partial(_place_bids, luck=luck)
    progress.by(PROPOSER, bid_step)
    while (
        not progress.turns
        or progress.turns % ROUNDS_PER_EPOCH
        or not _meets_approximation_bound(progress, share)
    ):
        progress.play_epoch(
            ROUNDS_PER_EPOCH - progress.turns % ROUNDS_PER_EPOCH,
            _assign_to_highest_bidders,
            bid_step,
        )
        if local_solver is not None:
            progress.finish_stalled_pieces(local_solver, luck=F.expr(luck))
        if not progress.size:
            return progress.decided().select(*pairs.columns)
    # Solve the few pairs whose agents are both still unmatched as a separate market.
    unmatched = materialize(
        progress.rest.filter("free AND price = 0").select(*pairs.columns)
    )
    extra_matches = (
        unmatched
        if unmatched.isEmpty()
        else _run_auction(unmatched, share, local_solver, luck)
    )
    return union_by_name(
        progress.decided(), progress.rest.filter("held"), extra_matches
    ).select(*pairs.columns)


def _place_bids(board: DataFrame, proposers: Groups, luck: str) -> DataFrame:
    """Set ``bid`` on each proposer's held pair, or its cheapest if unmatched, to the next-best price plus one."""
    choice = F.expr(
        f"min(struct(NOT held AS free, price, demand, {luck} AS luck, acceptor_id AS id))"
    )
    with_choice = proposers.attach(board, choice=choice)
    with_next_price = proposers.attach(
        with_choice,
        other=F.expr(f"min(IF(acceptor_id = choice.id, {_INFINITE_PRICE}, price))"),
    )
    bid_columns = columns(
        bid=f"IF(acceptor_id = choice.id, least(other + 1, {_INFINITE_PRICE}), NULL)",
        cheapest="least(price, other)",
        free="choice.free",
    )
    return with_next_price.withColumns(bid_columns).drop("choice", "other")


def _assign_to_highest_bidders(board: DataFrame, acceptors: Groups) -> DataFrame:
    """Assign each acceptor to its highest new bidder, or its current one if there is none, at the bid price."""
    best_bid = F.expr("max(nvl2(bid, struct(NOT held, bid, proposer_id AS id), NULL))")
    assignment_columns = columns(
        held="proposer_id <=> best.id", price="nvl(best.bid, 0)"
    )
    assigned = (
        acceptors.attach(board, best=best_bid)
        .withColumns(assignment_columns)
        .drop("best", "bid", "cheapest", "free")
    )
    return assigned.filter(f"held OR price < {_INFINITE_PRICE}")


def _meets_approximation_bound(progress: SolverProgress, share: float) -> bool:
    """Return whether the matching size is at least ``share`` of the smallest vertex cover derived from the prices.

    The highest price rises by at most one per round, so the histogram collected to the driver stays small.
    """
    bids = progress.rest.filter("bid IS NOT NULL")
    histogram = (
        bids.groupBy("held", "price", "cheapest")
        .agg(F.count("*").alias("size"))
        .collect()
    )

    def get_cover_size(level: int) -> int:
        return sum(
            row.size * ((row.held and row.price >= level) + (row.cheapest < level))
            for row in histogram
        )

    # Skip level 0: it would also have to count unmatched acceptors, which are not in the histogram.
    levels = range(1, max(row.price for row in histogram) + 2)
    decided_count = progress.decided().count()
    return decided_count + sum(row.size for row in histogram if row.held) >= share * (
        decided_count + min(map(get_cover_size, levels))
    )
