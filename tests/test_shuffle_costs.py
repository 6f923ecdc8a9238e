"""Tests that large tables use few shuffles, narrow shuffle rows and bounded partition sizes."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pairloom.learning.suggestions import detect_communities
from pairloom.operators.audit import verify
from pairloom.operators.outcomes import compute_choice_distribution
from pairloom.operators.preferences import assign_ties
from pairloom.operators.sketches import estimate_list_length_quantiles
from pairloom.plans.groups import Groups, join_groups
from pairloom.plans.packing import pack_columns
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import (
    MAX_GROUP_ROWS_KEY,
    MAX_STALLED_ROWS_KEY,
    MAX_TASK_ROWS_KEY,
    overridden,
)
from pairloom.solvers import late_cuts, maximum, policies, progress, shortlists
from pairloom.sources import versioned
from pairloom.sources.nested_lists import nest_preferences
from pairloom.streaming import lists
from tests import brute_force
from tests.markets import (
    PAIRS_SCHEMA,
    PREFS_SCHEMA,
    build_chain_market,
    create_edges_df,
    create_df,
    pairs_of,
    create_prefs_df,
    collect_sorted_rows,
    generate_skewed_market,
)
from tests.test_batch_costs import build_isolated_markets, update

# At this limit rows are counted rather than sampled, so even a tiny table gets a nonzero size estimate.
GROUP_LIMIT_CONFIG = {MAX_GROUP_ROWS_KEY: 1000}
ALWAYS_PACKED_CONFIG = GROUP_LIMIT_CONFIG | {MAX_STALLED_ROWS_KEY: 0}


def plan_of(table):
    return table._jdf.queryExecution().executedPlan().toString()


def count_shuffles(*tables):
    return sum(plan_of(table).count("Exchange hashpartitioning") for table in tables)


def get_max_partition_rows(table):
    return max(
        collect_sorted_rows(table.groupBy(F.spark_partition_id()).count(), "count")
    )[0]


@pytest.fixture
def stored(monkeypatch):
    """Record every DataFrame written as an intermediate table."""
    written_dfs = []
    original_write = ScratchTables.write
    monkeypatch.setattr(
        ScratchTables,
        "write",
        lambda self, df, *args: written_dfs.append(df)
        or original_write(self, df, *args),
    )
    return written_dfs


@pytest.fixture
def grouped(monkeypatch):
    """Record the columns of every DataFrame shuffled for a per-group computation."""
    shuffled_columns, original_each = [], Groups.each
    monkeypatch.setattr(
        Groups,
        "each",
        lambda self, df, transform: shuffled_columns.append(df.columns)
        or original_each(self, df, transform),
    )
    return shuffled_columns


@pytest.fixture
def many_lists(spark):
    """Single-entry preference lists totalling 20 times the per-task row limit."""
    with overridden(spark, GROUP_LIMIT_CONFIG | {MAX_TASK_ROWS_KEY: 200}):
        yield create_df(
            spark,
            [("proposer", agent, agent, 1) for agent in range(4000)],
            PREFS_SCHEMA,
        )


@pytest.mark.parametrize("wide", [True, False])
def test_alerts_open_and_close_with_full_scan_or_lookups(
    spark, tmp_path, monkeypatch, wide
):
    matching_df = create_df(
        spark, [(agent, agent) for agent in range(1, 4)], PAIRS_SCHEMA
    )
    job = lists.BlockingAlertJob(
        spark,
        str(tmp_path),
        create_prefs_df(spark, build_isolated_markets(2) | {(2, 3): (2, 0)}),
        matching_df,
    )
    if wide:
        monkeypatch.delattr(versioned, "scan_buckets")
    else:
        monkeypatch.setattr(lists, "_WIDE", 1)
    update(job, [(1, True, 2, 2, 3, 10, 10)], 1)
    assert collect_sorted_rows(job.result()) == [(2, 3, 2, 0)]
    update(job, [(2, False, 2, 3, None, 20, 20)], 2)
    assert collect_sorted_rows(job.result()) == []


def test_live_matching_reads_full_lists_without_version_join(spark, tmp_path, stored):
    job = lists.LiveMatchingJob(
        spark, str(tmp_path), create_prefs_df(spark, build_isolated_markets(2))
    )
    update(job, [], 1)
    update(job, [(1, True, 0, 0, None, 10, 10)], 2)
    assert collect_sorted_rows(job.result()) == [(0, None), (1, 1), (2, 2), (3, 3)]
    assert not any(
        "proposer_stamp" in plan and "Join" in plan for plan in map(plan_of, stored)
    )


def test_large_tied_market_is_pruned_without_splitting_into_components(
    spark, monkeypatch
):
    rng = random.Random(3)
    market = {
        (p, rng.randrange(300)): (rng.randrange(6), rng.randrange(6))
        for p in range(300)
        for _ in range(5)
    }
    market |= {
        (p - 20, a - 20): ranks for (p, a), ranks in build_chain_market([18]).items()
    }
    shortlist = brute_force.compute_shortlist(market)
    proposer_degrees = Counter(p for p, _ in shortlist)
    acceptor_degrees = Counter(a for _, a in shortlist)
    monkeypatch.delattr(progress, "with_pieces")
    with overridden(spark, {MAX_STALLED_ROWS_KEY: 100}):
        actual = collect_sorted_rows(
            shortlists.compute_shortlists(create_edges_df(spark, market)),
            "proposer_id",
            "acceptor_id",
            "settled",
        )
    assert actual == sorted(
        (p, a, proposer_degrees[p] == acceptor_degrees[a] == 1) for p, a in shortlist
    )


def test_incremental_pruning_stops_when_cutoffs_exceed_broadcast_limit(spark):
    with overridden(spark, {MAX_STALLED_ROWS_KEY: 1}):
        remaining_df, converged = late_cuts.prune_incrementally(
            create_edges_df(spark, build_isolated_markets(2)), ScratchTables()
        )
    assert not converged and pairs_of(remaining_df) == {
        (agent, agent) for agent in range(4)
    }


def test_verify_finds_matched_and_candidate_blocking_pairs_in_one_shuffle(
    spark, stored
):
    report = verify(
        create_df(spark, [(0, 1), (1, 0)], PAIRS_SCHEMA),
        create_edges_df(spark, build_isolated_markets(1)),
    ).first()
    assert (report.pairs, report.unacceptable, report.blocking) == (2, 0, 2)
    assert [(df.count(), count_shuffles(df)) for df in stored] == [(4, 1)]


def test_pack_columns_round_trips_in_range_and_overflow_values(spark):
    values = [None, -(2**63), -1, 0, 6, 7, 8, 2**59 - 2, 2**59 - 1, 2**63 - 1]
    rows = [
        (low, flag, high)
        for low in values
        for flag in (None, False, True)
        for high in values
    ]
    df = create_df(spark, rows, "low long, flag boolean, high long")
    packed_df, unpack = pack_columns(
        df, lambda part_df, _: part_df, {"low": 3, "flag": 2, "high": 59}
    )
    assert collect_sorted_rows(unpack(packed_df, Groups([]))) == rows
    assert packed_df.filter("low IN (0, 6) OR flag IS NOT NULL").isEmpty()


def test_label_propagation_uses_two_shuffles_per_iteration(spark, stored):
    listings_df = create_df(
        spark, list(build_isolated_markets(3)), "agent_id long, candidate_id long"
    )
    assert [
        label // 2
        for _, label in collect_sorted_rows(detect_communities(listings_df, passes=2))
    ] == [0, 0, 1, 1, 2, 2]
    assert count_shuffles(*stored) == 6


def test_only_truncated_entries_are_checked_for_blocking(spark, monkeypatch):
    checked_dfs = []
    original_blocking_against = policies.blocking_against
    monkeypatch.setattr(
        policies,
        "blocking_against",
        lambda edges_df, matched_df: checked_dfs.append(edges_df)
        or original_blocking_against(edges_df, matched_df),
    )
    edges_df = create_edges_df(spark, {(1, 1): (1, 1), (2, 1): (1, 2), (2, 2): (2, 1)})
    assert collect_sorted_rows(policies.compute_shortlist_costs(edges_df, [1, 2])) == [
        (1, 2, 1, 1),
        (2, 3, 2, 0),
    ]
    assert pairs_of(*checked_dfs) == {(2, 2)}


def test_assign_ties_bounds_partition_size(many_lists):
    assert get_max_partition_rows(assign_ties(many_lists, 0.2)) < 300


def test_lottery_numbers_are_not_shuffled_with_pairs(spark, grouped):
    market = {(1, 1): (1, 1), (2, 1): (1, 1), (3, 3): (1, 1)}
    result_df = policies.match_by_lottery(
        create_edges_df(spark, market), create_prefs_df(spark, market), draws=1
    )
    tied_proposers = collect_sorted_rows(
        result_df.filter("side = 'proposer' AND agent_id < 3"), "lottery", "partner_id"
    )
    assert [partner for _, partner in tied_proposers] == [1, None] and result_df.filter(
        "partner_id = 3"
    ).count() == 2
    assert not any("proposer_tiebreak" in columns for columns in grouped)


def test_auction_does_not_shuffle_random_column(spark, grouped):
    with overridden(spark, ALWAYS_PACKED_CONFIG):
        assert (
            maximum.find_maximum_matching(
                create_edges_df(spark, build_chain_market([3]))
            ).count()
            == 3
        )
    assert not any("luck" in columns for columns in grouped)


def test_regular_lists_are_ranked_in_one_shuffle_despite_hot_keys(spark, grouped):
    prefs_df = create_prefs_df(spark, generate_skewed_market(30, seed=1))
    matchings = {"none": create_df(spark, [], PAIRS_SCHEMA)}
    with overridden(spark, {MAX_GROUP_ROWS_KEY: 20}):
        distribution_df = compute_choice_distribution(matchings, prefs_df)
    assert len(grouped) == 1 and collect_sorted_rows(
        distribution_df
    ) == collect_sorted_rows(compute_choice_distribution(matchings, prefs_df))


def test_current_partners_win_ties_without_shuffling_tiebreaks(spark, grouped):
    edges_df = create_edges_df(spark, {(1, 1): (1, 1), (2, 1): (1, 1)})
    assert collect_sorted_rows(
        policies.restabilize(create_df(spark, [(2, 1), (5, 5)], PAIRS_SCHEMA), edges_df)
    ) == [(2, 1, 1, 1, True)]
    assert not any("proposer_tiebreak" in columns for columns in grouped)


def test_nest_preferences_bounds_partition_size(many_lists):
    assert get_max_partition_rows(nest_preferences(many_lists)) < 300


def test_join_groups_adds_no_random_values_to_rows(spark, monkeypatch):
    df, left_inputs = spark.range(100), []
    original_join = type(df).join
    monkeypatch.setattr(
        type(df),
        "join",
        lambda left, *args: left_inputs.append(left) or original_join(left, *args),
    )
    assert join_groups(df, spark.range(50), ["id"]).count() == 50
    assert left_inputs[0].drop("id").distinct().count() == 1


def test_list_summaries_look_up_each_side_separately(spark, tmp_path, monkeypatch):
    job = lists.ListSummaryJob(
        spark, str(tmp_path), create_prefs_df(spark, build_isolated_markets(1))
    )
    monkeypatch.delattr(versioned, "join_groups")
    update(job, [(1, True, 0, 1, 1, 10, 10), (2, False, 0, 1, None, 10, 10)], 1)
    assert collect_sorted_rows(job.result()) == [
        ("acceptor", 1, 1, 1, 0, 1),
        ("proposer", 0, 1, 2, 1, 0),
    ]


def test_list_length_aggregation_scales_partitions_with_input_size(spark, tmp_path):
    partition_counts = []
    for size in (4000, 16_000):
        rows = [("proposer", entry // 4, entry, 1) for entry in range(size)]
        path = str(tmp_path / f"{size} entries")
        create_df(spark, rows + rows[:50], PREFS_SCHEMA).write.parquet(path)
        with overridden(spark, {MAX_TASK_ROWS_KEY: 1000}):
            result_df = estimate_list_length_quantiles(spark.read.parquet(path), [1000])
        plan = plan_of(result_df)
        assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]
        partition_counts.append(
            int(re.search(r"Exchange hashpartitioning\(agent_id\S+ (\d+)\)", plan)[1])
        )
        assert collect_sorted_rows(result_df, "measure", "estimate") == [
            ("list_length", 4),
            ("times_listed", 0),
        ]
    assert partition_counts[0] >= 4 and partition_counts[1] >= max(
        16, 2 * partition_counts[0]
    )
