"""Tests for streaming job output after each micro-batch, with a crash injected after each table's commit."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from pairloom.sources import versioned
from pairloom.streaming.activity import ChangeActivityJob, MutualInterestJob
from pairloom.streaming.instances import InstanceMatchingJob
from pairloom.streaming.list_ingest import ListIngestJob
from pairloom.streaming.lists import BlockingAlertJob, ListSummaryJob, LiveMatchingJob
from tests.markets import (
    PAIRS_SCHEMA,
    create_df,
    parse_market,
    create_prefs_df,
    collect_sorted_rows,
)

MICROS_PER_HOUR = 3_600_000_000
SAMPLE_MARKET = parse_market("1: 1 2; 2: 2 1", "1: 1 2; 2: 1 2")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that lands rows and runs a job, injecting one crash per table right after its commit."""
    original_touch = versioned.touch

    def run_batch(job, rows, schema=None):
        crashed_tables = set()

        def commit_and_crash(session, marker_path):
            original_touch(session, marker_path)
            table_path = marker_path.rpartition("/")[0]
            if table_path not in crashed_tables:
                crashed_tables.add(table_path)
                raise OSError("made-up crash")

        job.land(create_df(spark, rows, schema or job.SCHEMA), f"{tmp_path}/landing")
        with monkeypatch.context() as patch:
            patch.setattr(versioned, "touch", commit_and_crash)
            while True:
                try:
                    job.follow(job.watch(f"{tmp_path}/landing"))
                    break
                except StreamingQueryException as error:
                    assert "made-up crash" in str(error)
        assert crashed_tables
        return job.result()

    return run_batch


def test_list_ingest(spark, tmp_path, feed):
    job = ListIngestJob(spark, f"{tmp_path}/job")
    schema = "side string, line_text string"
    columns = ["side", "line_count", "conflicting", "tokens"]
    # The malformed lines are synthetic test data.
    lists_df = feed(
        job,
        [("proposer", "1: 2 -3"), ("acceptor", "1: 4"), ("proposer", "1: x")],
        schema,
    )
    assert collect_sorted_rows(lists_df, *columns) == [
        ("acceptor", 1, False, [4]),
        ("proposer", 1, False, [2, -3]),
    ]
    lists_df = feed(
        job,
        [("proposer", "01:  2 -03"), ("acceptor", "1: 5"), ("acceptor", "no colon ")],
        schema,
    )
    assert collect_sorted_rows(lists_df, *columns) == [
        ("acceptor", 2, True, None),
        ("proposer", 2, False, [2, -3]),
    ]
    assert collect_sorted_rows(job.quarantined()) == [
        ("acceptor", "no colon ", "colon"),
        ("proposer", "1: x", "token"),
    ]


def test_instances_are_published_when_complete_and_retracted_on_extra_lines(
    spark, tmp_path, feed
):
    job = InstanceMatchingJob(spark, f"{tmp_path}/job")
    assert collect_sorted_rows(
        feed(job, [(1, 0, "1"), (1, 1, "1"), (1, 2, "1"), (2, 5, "3 1"), (2, 6, "1")])
    ) == [(1, 1, 1, 1, 1)]
    assert collect_sorted_rows(
        feed(job, [(1, 3, "1"), (2, 4, "1 0 0"), (2, 7, " ")])
    ) == [(2, 1, 1, 2, 1)]
    assert collect_sorted_rows(
        job.pairs(), "instance_id", "proposer_id", "acceptor_id"
    ) == [(2, 1, 1)]


def test_change_activity_deduplicates_changes(spark, tmp_path, feed):
    job = ChangeActivityJob(spark, f"{tmp_path}/job")
    first_change = (1, True, 1, 1, None, 5, 6)
    assert collect_sorted_rows(
        feed(job, [first_change, first_change]).drop("hour_start")
    ) == [(True, 1, 1, 0)]
    assert collect_sorted_rows(
        feed(job, [first_change, (2, True, 1, 1, 3, 9, 900 * MICROS_PER_HOUR)]).drop(
            "hour_start"
        )
    ) == [(True, 2, 1, 1)]


def test_mutual_interest_is_detected_across_batches(spark, tmp_path, feed):
    job = MutualInterestJob(spark, f"{tmp_path}/job")
    first_change = (1, True, 1, 1, 1, 30 * MICROS_PER_HOUR, 30 * MICROS_PER_HOUR)
    assert collect_sorted_rows(feed(job, [first_change])) == []
    late_changes = [
        (2, False, 1, 1, 1, 6 * MICROS_PER_HOUR, 99 * MICROS_PER_HOUR),
        (3, False, 1, 1, 1, 6 * MICROS_PER_HOUR - 1, 99 * MICROS_PER_HOUR),
    ]
    assert collect_sorted_rows(
        feed(job, [first_change, *late_changes]).drop("mutual_at")
    ) == [(1, 1, 1)]


def test_list_summaries(spark, tmp_path, feed):
    job = ListSummaryJob(
        spark, f"{tmp_path}/job", create_prefs_df(spark, SAMPLE_MARKET)
    )
    tie_change = (1, True, 2, 1, 1, 10, 10)
    assert collect_sorted_rows(feed(job, [tie_change])) == [("proposer", 2, 1, 2, 1, 1)]
    withdrawals = [(2, True, 2, 1, None, 20, 20), (3, True, 2, 2, None, 20, 20)]
    assert collect_sorted_rows(feed(job, [tie_change, *withdrawals])) == [
        ("proposer", 2, 3, 0, 0, None)
    ]


def test_blocking_alerts_open_and_close_when_only_partner_rank_changes(
    spark, tmp_path, feed
):
    job = BlockingAlertJob(
        spark,
        f"{tmp_path}/job",
        create_prefs_df(spark, SAMPLE_MARKET),
        create_df(spark, [(1, 1), (2, 2)], PAIRS_SCHEMA),
    )
    assert collect_sorted_rows(job.result()) == []
    assert collect_sorted_rows(feed(job, [(1, True, 1, 1, 3, 10, 10)])) == [
        (1, 2, 2, 1)
    ]
    assert collect_sorted_rows(feed(job, [(2, False, 2, 2, 1, 20, 20)])) == []


def test_live_matching_is_stable_after_each_batch(spark, tmp_path, feed):
    job = LiveMatchingJob(
        spark, f"{tmp_path}/job", create_prefs_df(spark, SAMPLE_MARKET)
    )
    assert collect_sorted_rows(feed(job, [(1, True, 1, 1, 3, 10, 10)])) == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(
        feed(job, [(2, True, 1, 1, 2, 20, 20), (3, False, 2, 1, None, 5, 20)])
    ) == [(1, 2), (2, None)]
