"""Tests for preference list and matching operators: hand-written cases, sampling, skew handling and query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pairloom import queries
from pairloom.learning import appeal
from pairloom.operators import audit, preferences, sketches
from pairloom.plans.settings import MAX_GROUP_ROWS_KEY, overridden
from pairloom.sources.tables import load_side
from tests.markets import (
    PAIRS_SCHEMA,
    create_edges_df,
    create_df,
    parse_market,
    collect_sorted_rows,
)

OPPOSED_PREFS_MARKET = parse_market("1: 1 2; 2: 2 1", "1: 2 1; 2: 1 2")
TIED_MARKET = parse_market("1: 1 -2; 2: 1", "1: 1 2; 2: 1")

PER_LIST_QUERIES = [
    "pack_preference_lists",
    "transpose_preferences",
    "assign_random_ties",
    "tie_groups",
]
WINDOWED_QUERIES = [
    "preference_stats",
    "rank_by_score",
    "approx_rival_counts",
    "check_instance_files",
    "partner_rank_profile",
]


@pytest.mark.parametrize(
    "market, pairs, faults",
    [
        (OPPOSED_PREFS_MARKET, [], {"blocking": 4}),
        (OPPOSED_PREFS_MARKET, [(1, 1)], {"blocking": 2}),
        (OPPOSED_PREFS_MARKET, [(1, 1), (2, 1)], {"double_booked": 1, "blocking": 1}),
        (TIED_MARKET, [(1, 2), (2, 1)], {}),
        (TIED_MARKET, [(1, 1), (2, 2)], {"unacceptable": 2}),
    ],
)
def test_verify_counts_each_violation_type(spark, market, pairs, faults):
    report = (
        audit.verify(
            create_df(spark, pairs, PAIRS_SCHEMA), create_edges_df(spark, market)
        )
        .first()
        .asDict()
    )
    assert report == dict.fromkeys(audit.VIOLATION_TYPES, 0) | faults | {
        "pairs": len(pairs),
        "valid": not faults,
    }


@pytest.fixture(scope="module")
def banded(spark):
    """20,000 agents per side. Proposer p and the p % 10 + 1 acceptors starting at p list each other, nearest first."""
    offsets_df = spark.range(20_000).selectExpr(
        "id AS proposer_id", "explode(sequence(0, id % 10)) AS pref_rank"
    )
    pairs_df = offsets_df.withColumn(
        "acceptor_id", F.expr("(proposer_id + pref_rank) % 20000")
    )
    return preferences.both_sides(pairs_df, pairs_df)


def test_blocking_share_uses_small_deterministic_sample(spark, banded):
    matching_df = spark.range(0, 20_000, 3).selectExpr(
        "id AS proposer_id", "id AS acceptor_id"
    )
    exact_share = (
        audit.blocking_pairs(matching_df, preferences.mutual_pairs(banded)).count()
        / 110_000
    )
    [(share, sample_size)] = collect_sorted_rows(
        audit.estimate_blocking_share(matching_df, banded, error=0.04)
    )
    assert sample_size < 11_000 and share == pytest.approx(exact_share, abs=0.04)
    assert collect_sorted_rows(
        audit.estimate_blocking_share(matching_df, banded.repartition(5), error=0.04)
    ) == [(share, sample_size)]


def test_quantiles_include_every_agent_despite_large_error_bound(spark, banded):
    outlier_df = spark.range(500).selectExpr(
        "'proposer' AS side", "-1L AS agent_id", "id AS candidate_id", "id AS pref_rank"
    )
    max_quantile_df = sketches.estimate_list_length_quantiles(
        banded.union(outlier_df), [1000], error=0.4
    )
    assert collect_sorted_rows(
        max_quantile_df.where("side = 'proposer' AND measure = 'list_length'"),
        "estimate",
    ) == [(500,)]


@pytest.mark.parametrize(
    "name", ["preference_stats", "random_market_stats", "approx_list_length_quantiles"]
)
def test_stats_queries_avoid_eager_actions_and_collect_list(
    spark, odd, capsys, monkeypatch, name
):
    with monkeypatch.context() as patch:
        for action in ("collect", "count"):
            patch.setattr(type(spark.range(0)), action, None)
        queries.get_queries_by_name()[name](spark, odd.folder).explain()
    assert "collect_list" not in capsys.readouterr().out


def test_quantiles_stay_within_error_bound(banded):
    precise_df = sketches.estimate_list_length_quantiles(
        banded, [250, 950], error=0.049
    )
    coarse_df = sketches.estimate_list_length_quantiles(banded, [250, 950], error=0.149)
    length_filter = "side = 'proposer' AND measure = 'list_length'"
    assert collect_sorted_rows(precise_df.where(length_filter), "estimate") == [
        (3,),
        (10,),
    ]
    assert [
        value
        for (value,) in collect_sorted_rows(coarse_df.where(length_filter), "estimate")
    ] == pytest.approx([3, 10], abs=1)


def test_appeal_ranks_candidates_by_pairwise_wins(spark):
    prefs_df = create_df(
        spark,
        [(1, 7, 1), (1, 8, 2), (1, 9, 2), (2, 8, 1), (2, 9, 5), (3, 6, 1)],
        f"{PAIRS_SCHEMA}, pref_rank long",
    )
    scores = dict(
        collect_sorted_rows(
            appeal.learn_appeal(preferences.to_side_prefs(prefs_df, "proposer")),
            "candidate_id",
            "appeal",
        )
    )
    assert scores[7] > scores[8] > scores[6] == 0 > scores[9]


def test_random_ties_ignore_row_order(spark, odd):
    prefs_df = load_side(spark, odd.folder, "proposer")
    cases = (prefs_df, 1), (prefs_df.repartition(7), 1), (prefs_df, 2)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(preferences.assign_ties(df, 0.5, seed))
        for df, seed in cases
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("name", PER_LIST_QUERIES + WINDOWED_QUERIES)
def test_splitting_hot_groups_preserves_results(spark, odd, name):
    query = queries.get_queries_by_name()[name]
    expected = collect_sorted_rows(query(spark, odd.folder))
    with overridden(spark, {MAX_GROUP_ROWS_KEY: 15}):
        assert collect_sorted_rows(query(spark, odd.folder)) == expected


@pytest.mark.parametrize(
    "name",
    [*PER_LIST_QUERIES, "mutual_pairs", "empty_lists", "unpack_preference_lists"],
)
def test_plan_has_one_shuffle_and_no_python_udfs(spark, odd, capsys, name):
    queries.get_queries_by_name()[name](spark, odd.folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
