"""Tests for connected components, maximum matchings, market collections and the policies built on the solvers."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from pairloom.plans.settings import (
    MAX_GROUP_ROWS_KEY,
    MAX_COMPONENT_ROWS_KEY,
    overridden,
)
from pairloom.solvers import components, in_task, maximum, policies
from pairloom.solvers.collection import MarketCollection
from tests import brute_force
from tests.markets import (
    build_chain_market,
    create_edges_df,
    create_multi_market_edges_df,
    pairs_by_market,
    pairs_of,
    create_prefs_df,
    generate_random_markets,
    collect_sorted_rows,
    generate_skewed_market,
)


def generate_sparse_market(size, entries_per_proposer, seed, ranks=1000):
    rng = random.Random(seed)
    pairs = [
        (proposer, rng.randrange(size))
        for proposer in range(size)
        for _ in range(entries_per_proposer)
    ]
    return {pair: (rng.randrange(ranks), rng.randrange(ranks)) for pair in pairs}


@pytest.mark.parametrize("limit", [0, 100, 1_000_000])
def test_finds_connected_components_of_any_diameter(spark, limit):
    markets = generate_random_markets(100, seed=12) | {-1: build_chain_market([300, 2])}
    expected = []
    for market_id, market in markets.items():
        for component in brute_force.components(brute_force.mutual(market)):
            proposers = [agent for side, agent in component if side == "proposer"]
            expected += [
                (
                    market_id,
                    *vertex,
                    min(proposers),
                    len(proposers),
                    len(component) - len(proposers),
                )
                for vertex in component
            ]
    with overridden(spark, {MAX_GROUP_ROWS_KEY: limit}):
        assert collect_sorted_rows(
            components.find_connected_components(
                create_multi_market_edges_df(spark, markets)
            )
        ) == sorted(expected)


def test_auction_finds_maximum_matching(spark, mode):
    markets = generate_random_markets(
        300, seed=13, largest=4 if mode == "hot_groups" else 9
    )
    if mode == "finish_in_tasks":
        markets[-1] = generate_sparse_market(3000, 3, seed=13)
    matchings = pairs_by_market(
        maximum.any_largest_matching(create_multi_market_edges_df(spark, markets))
    )
    for market_id, market in markets.items():
        assert brute_force.is_matching(market, matchings[market_id])
        assert len(matchings[market_id]) == brute_force.compute_maximum_matching_size(
            market
        )


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_auction_returns_maximal_matching_within_approximation_ratio(spark, share):
    market = dict.fromkeys(generate_sparse_market(3000, 4, seed=18), (1, 1))
    pairs = pairs_of(
        maximum.find_maximum_matching(create_edges_df(spark, market), share)
    )
    assert brute_force.is_stable(market, pairs)
    assert len(pairs) >= share * brute_force.compute_maximum_matching_size(market)


@pytest.mark.parametrize(
    "match",
    [
        lambda edges_df: maximum.find_maximum_matching(edges_df, 0.97),
        lambda edges_df: policies.find_almost_stable_matching(edges_df, 0.05)[0],
    ],
    ids=["near_maximum", "almost_stable"],
)
def test_approximate_matchings_are_independent_of_size_limits(spark, match):
    edges_df = create_edges_df(
        spark,
        generate_sparse_market(300, 5, seed=19)
        | {(p, 7): (900, p) for p in range(100)},
    )
    results = []
    for limits in (
        {},
        {MAX_COMPONENT_ROWS_KEY: 0},
        {MAX_COMPONENT_ROWS_KEY: 40, MAX_GROUP_ROWS_KEY: 50},
    ):
        with overridden(spark, limits):
            results.append(pairs_of(match(edges_df)))
    assert results[0] == results[1] == results[2]


def test_collection_matches_reference_for_large_and_small_markets(spark):
    markets = {
        market_id: brute_force.mutual(market)
        for market_id, market in generate_random_markets(300, 14, largest=9).items()
    }
    with overridden(spark, {MAX_COMPONENT_ROWS_KEY: 120}):
        collection = MarketCollection(create_multi_market_edges_df(spark, markets))
        matchings = collection.optimal(), collection.by_rounds(), collection.maximum()
    optimal_pairs, large_pairs, maximum_pairs = map(pairs_by_market, matchings)
    for market_id, market in markets.items():
        assert optimal_pairs[market_id] == brute_force.optimal(market)
        assert large_pairs[market_id] == brute_force.simulate_two_pass_rounds(market)[0]
        assert brute_force.is_matching(market, maximum_pairs[market_id])
        assert len(
            maximum_pairs[market_id]
        ) == brute_force.compute_maximum_matching_size(market)


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 7])
def test_rebatching_never_splits_components(monkeypatch, batch_rows):
    monkeypatch.setattr(in_task, "_GATHER_ROWS", 5)
    component_ids = [
        component_id
        for component_id, size in enumerate([1, 3, 4, 12, 4, 4, 1, 1, 6])
        for _ in range(size)
    ]
    batches = pa.table({"piece": component_ids}).to_batches(batch_rows)
    rebatched = [
        table["piece"].to_pylist()
        for table in in_task._rebatch_by_component(iter(batches), ["piece"])
    ]
    assert sum(rebatched, []) == component_ids
    assert sum(len(set(batch)) for batch in rebatched) == len(set(component_ids))
    assert max(map(len, rebatched)) <= 5 + 12 + batch_rows


def test_fair_matching_lies_between_proposer_and_acceptor_optimal(spark):
    # Each proposer is ranked last by its first choice, so either side's optimal matching costs 10 per pair.
    cyclic_market = {
        (p, (p + shift) % 3): ranks
        for p in range(3)
        for shift, ranks in enumerate([(1, 9), (2, 2), (9, 1)])
    }
    asymmetric_market = {(5, 5): (1, 9), (5, 6): (2, 1), (6, 6): (1, 9), (6, 5): (2, 1)}
    result_df = policies.find_fair_matching(
        create_edges_df(spark, cyclic_market | asymmetric_market | {(8, 8): (4, 4)})
    )
    assert pairs_of(result_df) == {(0, 1), (1, 2), (2, 0), (5, 6), (6, 5), (8, 8)}


def test_fair_matching_breaks_ties_to_minimize_rank_sum(spark):
    # Proposers 0 and 1 and acceptors 2 and 3 are indifferent; breaking ties by ID would cost 10 per pair.
    market = {(p, a): (1, 9 if p == a else 1) for p in (0, 1) for a in (0, 1)}
    market |= {(p, a): (9 if p == a else 1, 1) for p in (2, 3) for a in (2, 3)}
    rank_sums = sorted(
        sum(sum(market[pair]) for pair in pairs)
        for pairs in brute_force.enumerate_stable_matchings(market)
    )
    fair_pairs = pairs_of(policies.find_fair_matching(create_edges_df(spark, market)))
    assert (sum(sum(market[pair]) for pair in fair_pairs), rank_sums) == (
        8,
        [8, 24, 24, 40],
    )


def test_fair_matching_is_stable_and_costs_less_than_either_side_optimal(spark):
    market = generate_sparse_market(40, 200, seed=15, ranks=10**9)
    pairs = pairs_of(policies.find_fair_matching(create_edges_df(spark, market)))
    costs = [
        sum(sum(market[pair]) for pair in matching)
        for matching in (
            pairs,
            brute_force.optimal(market),
            brute_force.acceptor_optimal(market),
        )
    ]
    assert brute_force.is_stable(market, pairs)
    assert costs[0] < min(costs[1:])


@pytest.mark.parametrize("share", [0, 0.2])
def test_almost_stable_matching_respects_blocking_share_limit(spark, share):
    market = generate_sparse_market(500, 8, seed=16)
    pairs, blocking_pairs = map(
        pairs_of,
        policies.find_almost_stable_matching(create_edges_df(spark, market), share),
    )
    assert brute_force.is_matching(market, pairs)
    assert blocking_pairs == brute_force.blocking(market, pairs)
    assert len(blocking_pairs) <= share * len(market) and bool(blocking_pairs) == bool(
        share
    )


def test_lottery_depends_on_seed_but_not_partitioning(spark):
    market = generate_skewed_market(40, seed=17)
    edges_df = create_edges_df(spark, market)
    prefs_df = create_prefs_df(spark, market)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            policies.match_by_lottery(df, prefs_df, draws=2, draw_key=seed)
        )
        for df, seed in ((edges_df, 1), (edges_df.repartition(5), 1), (edges_df, 2))
    )
    assert baseline == repartitioned != reseeded
