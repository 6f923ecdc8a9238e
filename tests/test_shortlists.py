from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from pairloom.plans.settings import (
    MAX_GROUP_ROWS_KEY,
    MAX_COMPONENT_ROWS_KEY,
    overridden,
)
from pairloom.solvers import in_task, shortlists
from tests import brute_force
from tests.markets import (
    build_chain_market,
    create_edges_df,
    create_multi_market_edges_df,
    create_df,
    in_order,
    pairs_by_market,
    pairs_of,
    generate_random_markets,
    collect_sorted_rows,
    generate_skewed_market,
)


def assert_pairs_match_reference(df, markets, reference_solver):
    actual = pairs_by_market(df)
    assert {market_id: actual[market_id] for market_id in markets} == {
        market_id: reference_solver(market) for market_id, market in markets.items()
    }


def test_optimal_matching_equals_deferred_acceptance(spark, mode):
    markets = generate_random_markets(800, seed=5)
    assert_pairs_match_reference(
        shortlists.optimal_matching(create_multi_market_edges_df(spark, markets)),
        markets,
        brute_force.optimal,
    )


def test_optimal_matching_in_tasks(spark):
    markets = generate_random_markets(500, seed=6, largest=12)
    assert_pairs_match_reference(
        shortlists.optimal_matching_in_tasks(
            create_multi_market_edges_df(spark, markets)
        ),
        markets,
        brute_force.optimal,
    )


def test_finds_proposer_and_acceptor_optimal_matchings(spark, mode):
    markets = generate_random_markets(800, seed=7)
    proposer_optimal_df, acceptor_optimal_df = shortlists.find_optimal_matchings(
        create_multi_market_edges_df(spark, markets)
    )
    assert_pairs_match_reference(proposer_optimal_df, markets, brute_force.optimal)
    assert_pairs_match_reference(
        acceptor_optimal_df, markets, brute_force.acceptor_optimal
    )


def test_match_with_seats_equals_college_admissions_reference(spark, mode):
    markets = generate_random_markets(
        500, seed=8, largest=5 if mode == "hot_groups" else 10
    )
    rng = random.Random(8)
    capacities = {
        (market_id, acceptor): rng.choice([None, -1, 0, 1, 2, 2, 3, 2**31 - 1])
        for market_id, market in markets.items()
        for _, acceptor in market
        if acceptor != 2
    }
    seats_df = create_df(
        spark,
        [(*key, count) for key, count in capacities.items()],
        "market_id long, acceptor_id long, seats int",
    )
    expected = []
    for market_id, market in markets.items():
        market_capacities = {
            a: capacities[market_id, a]
            for _, a in market
            if capacities.get((market_id, a)) is not None
        }
        filled_seats = Counter()
        for pair in sorted(
            brute_force.optimal(market, market_capacities),
            key=lambda pair: (market[pair][1], pair[0]),
        ):
            filled_seats[pair[1]] += 1
            expected.append((market_id, *pair, filled_seats[pair[1]]))
    result_df = shortlists.match_with_seats(
        create_multi_market_edges_df(spark, markets), seats_df
    )
    assert collect_sorted_rows(
        result_df, "market_id", "proposer_id", "acceptor_id", "seat_no"
    ) == in_order(expected)


def test_shortlists_are_fixed_point_of_pruning(spark, mode):
    markets = generate_random_markets(
        800, seed=9, largest=10 if mode == "finish_in_tasks" else 5
    )
    expected = []
    for market_id, market in markets.items():
        shortlist = brute_force.compute_shortlist(market)
        proposer_degrees, acceptor_degrees = Counter(p for p, _ in shortlist), Counter(
            a for _, a in shortlist
        )
        expected += [
            (market_id, p, a, proposer_degrees[p] == acceptor_degrees[a] == 1)
            for p, a in shortlist
        ]
    result_df = shortlists.compute_shortlists(
        create_multi_market_edges_df(spark, markets)
    )
    assert collect_sorted_rows(
        result_df, "market_id", "proposer_id", "acceptor_id", "settled"
    ) == in_order(expected)


def test_shortlists_preserve_every_stable_matching(spark):
    markets = generate_random_markets(300, seed=10, largest=4)
    shortlist_by_market = pairs_by_market(
        shortlists.compute_shortlists(create_multi_market_edges_df(spark, markets))
    )
    for market_id, market in markets.items():
        assert all(
            pairs <= shortlist_by_market[market_id]
            for pairs in brute_force.enumerate_stable_matchings(market)
        )


def test_hot_acceptor_with_many_seats(spark):
    market = generate_skewed_market(60, seed=11)
    seats_df = create_df(spark, [(7, 9)], "acceptor_id long, seats int")
    with overridden(spark, {MAX_GROUP_ROWS_KEY: 45}):
        result_df = shortlists.match_with_seats(
            create_edges_df(spark, market), seats_df
        )
    assert pairs_of(result_df) == brute_force.optimal(market, {7: 9})


def test_stalled_market_is_solved_per_component(spark):
    market = build_chain_market([150, 150, 150, 150, 150, 206])
    with overridden(spark, {MAX_COMPONENT_ROWS_KEY: 400}):
        epochs = list(
            shortlists.iter_pruning_epochs(
                create_edges_df(spark, market), finish=in_task.admit
            )
        )
    assert len(epochs) <= 8
    assert pairs_of(epochs[-1].rows()) == brute_force.optimal(market)


def test_tiebreak_applies_after_rank_and_before_id(spark):
    edges_df = create_edges_df(spark, {(1, 1): (1, 1), (2, 1): (1, 1), (3, 1): (1, 2)})
    assert pairs_of(shortlists.optimal_matching(edges_df)) == {(1, 1)}
    higher_id_first_df = edges_df.withColumn("acceptor_tiebreak", -F.col("proposer_id"))
    assert pairs_of(shortlists.optimal_matching(higher_id_first_df)) == {(2, 1)}


def test_empty_market_has_no_pairs(spark):
    assert shortlists.optimal_matching(create_edges_df(spark, {})).count() == 0
    assert (
        shortlists.compute_shortlists(
            create_edges_df(spark, {(1, 1): (1, None)})
        ).count()
        == 0
    )
