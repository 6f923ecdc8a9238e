"""Tests that a micro-batch reads, shuffles and solves only the data affected by its rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from pairloom.plans.scratch import scratch_scope
from pairloom.plans.settings import MAX_BUCKET_BYTES_KEY, overridden
from pairloom.solvers import repair
from pairloom.sources import versioned
from pairloom.streaming.activity import MutualInterestJob
from pairloom.streaming.instances import InstanceMatchingJob
from pairloom.streaming.lists import BlockingAlertJob, ListSummaryJob, LiveMatchingJob
from tests import brute_force
from tests.markets import (
    PAIRS_SCHEMA,
    build_chain_market,
    create_df,
    pairs_of,
    create_prefs_df,
    collect_sorted_rows,
)


def build_isolated_markets(count):
    """Build disjoint markets with two agents per side, where each agent prefers the candidate with the same ID."""
    return {
        (p, p ^ offset): (1 + offset, 1 + offset)
        for p in range(2 * count)
        for offset in (0, 1)
    }


def update(job, rows, version):
    with scratch_scope():
        job.update(create_df(job.spark, rows, job.SCHEMA), version)


@pytest.fixture
def rows_looked_up(spark, tmp_path, monkeypatch):
    """Yield a function that runs a batch and returns the row count of its largest bucket scan.

    During the batch, broadcast joins are disabled and only the bucketed copies of large tables are readable.
    """
    original_scan = versioned.scan_buckets
    row_counts = []

    def scan_and_count(*args):
        df = original_scan(*args)
        row_counts.append(df.count())
        return df

    def run_batch(job, rows, version):
        backups = {
            path: path.read_bytes()
            for bucket_dir in tmp_path.rglob("_by_*")
            for path in bucket_dir.parent.glob("part-*")
        }
        assert backups
        with monkeypatch.context() as patch, overridden(
            spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            patch.setattr(versioned, "scan_buckets", scan_and_count)
            for path in backups:
                path.write_text("deliberately corrupted, made up for the test")
            update(job, rows, version)
        for path, contents in backups.items():
            path.write_bytes(contents)
        return max(row_counts)

    with overridden(spark, {MAX_BUCKET_BYTES_KEY: 8000}):
        yield run_batch


def test_list_summary_prunes_buckets_by_agent(spark, tmp_path, rows_looked_up):
    job = ListSummaryJob(
        spark, str(tmp_path), create_prefs_df(spark, build_isolated_markets(5000))
    )
    assert rows_looked_up(job, [(1, False, 8, 9, 1, 10, 10)], 1) < 20_000 / 8
    assert collect_sorted_rows(job.result()) == [("acceptor", 9, 1, 2, 1, 8)]


def test_blocking_alert_prunes_buckets_for_changed_pair(
    spark, tmp_path, rows_looked_up
):
    placements_df = create_df(
        spark, [(agent, agent) for agent in range(10_000)], PAIRS_SCHEMA
    )
    job = BlockingAlertJob(
        spark,
        str(tmp_path),
        create_prefs_df(spark, build_isolated_markets(5000) | {(8, 9): (2, 0)}),
        placements_df,
    )
    assert rows_looked_up(job, [(1, True, 8, 8, 3, 10, 10)], 1) < 20_000 / 5
    assert collect_sorted_rows(job.result()) == [(8, 9, 2, 0)]


def test_mutual_interest_prunes_history_buckets(spark, tmp_path, rows_looked_up):
    job = MutualInterestJob(spark, str(tmp_path))
    update(job, [(agent, True, agent, agent, 1, 10, 10) for agent in range(10_000)], 1)
    assert rows_looked_up(job, [(-1, False, 8, 8, 1, 20, 20)], 2) < 10_000 / 8
    assert collect_sorted_rows(job.result().drop("mutual_at")) == [(8, 8, 1)]


def test_instance_matching_prunes_buckets_by_instance(spark, tmp_path, rows_looked_up):
    job = InstanceMatchingJob(spark, str(tmp_path))
    update(
        job,
        [
            (instance_id, line_no, "1")
            for instance_id in range(20_000)
            for line_no in (0, 1)
        ],
        1,
    )
    assert rows_looked_up(job, [(8, 2, "1")], 2) < 40_000 / 8
    assert collect_sorted_rows(job.result()) == [(8, 1, 1, 1, 1)]


def test_live_matching_recomputes_only_around_stability_violations(
    spark, tmp_path, monkeypatch
):
    solved_pairs, restabilize = [], repair.restabilize
    monkeypatch.setattr(
        repair,
        "restabilize",
        lambda previous_df, edges_df: solved_pairs.append(pairs_of(edges_df))
        or restabilize(previous_df, edges_df),
    )
    job = LiveMatchingJob(
        spark, str(tmp_path), create_prefs_df(spark, build_isolated_markets(50))
    )
    update(job, [], 1)

    non_blocking_edits = [
        (1, True, 0, 1, 0, 10, 10),
        (2, False, 2, 2, 9, 10, 10),
        (3, True, 4, 5, None, 10, 10),
    ]
    update(job, non_blocking_edits, 2)
    assert solved_pairs == [] and len(list(Path(tmp_path, "matching").glob("0*"))) == 1

    update(job, [(4, True, 8, 9, 0, 20, 20), (5, False, 8, 9, 0, 20, 20)], 3)
    assert solved_pairs == [{(8, 8), (8, 9), (9, 8), (9, 9)}]
    assert pairs_of(job.matching.pairs()) == {
        (agent, agent ^ (agent in (8, 9))) for agent in range(100)
    }


def test_batch_editing_most_lists_is_checked_in_one_pass(spark, tmp_path, monkeypatch):
    solved_edge_counts = []
    restabilize = repair.restabilize
    monkeypatch.setattr(
        repair,
        "restabilize",
        lambda previous_df, edges_df: solved_edge_counts.append(edges_df.count())
        or restabilize(previous_df, edges_df),
    )
    monkeypatch.delattr(repair, "_faults")
    job = LiveMatchingJob(
        spark, str(tmp_path), create_prefs_df(spark, build_isolated_markets(50))
    )
    update(job, [], 1)

    non_blocking_edits = [
        (agent, True, agent, agent, 0, 10, 10) for agent in range(100)
    ]
    update(job, non_blocking_edits, 2)
    assert solved_edge_counts == []

    update(
        job,
        [
            *non_blocking_edits,
            (100, True, 8, 9, -1, 20, 20),
            (101, False, 8, 9, -1, 20, 20),
        ],
        3,
    )
    assert solved_edge_counts == [200]
    assert pairs_of(job.matching.pairs()) == {
        (agent, agent ^ (agent in (8, 9))) for agent in range(100)
    }


def test_live_matching_is_stable_after_each_random_batch(spark, tmp_path):
    rng = random.Random(0)
    random_pairs = [
        (rng.randrange(300, 330), rng.randrange(300, 330)) for _ in range(70)
    ]
    market = {
        (p + 1000, a + 1000): ranks
        for (p, a), ranks in build_isolated_markets(300).items()
    } | build_chain_market([9])
    market |= {pair: (rng.randint(1, 3), rng.randint(1, 3)) for pair in random_pairs}
    job = LiveMatchingJob(spark, str(tmp_path), create_prefs_df(spark, market))
    update(job, [], 0)

    # The first edit cascades through an entire chain, and the last batch affects most of the market.
    batches = [[(True, 0, 0, None)]] + [
        [
            (rng.random() < 0.5, *rng.choice(pairs), rng.choice([None, 0, 2, 4]))
            for _ in range(batch_size)
        ]
        for pairs, batch_size in [(random_pairs, 4)] * 6 + [(list(market), 400)]
    ]
    for version, edits in enumerate(batches, start=1):
        update(
            job,
            [
                (version * 1000 + index, *edit, version, version)
                for index, edit in enumerate(edits)
            ],
            version,
        )
        for is_proposer, *pair, rank in edits:
            proposer_rank, acceptor_rank = market[tuple(pair)]
            market[tuple(pair)] = (
                (rank, acceptor_rank) if is_proposer else (proposer_rank, rank)
            )
        assert brute_force.is_stable(market, pairs_of(job.matching.pairs()))
