"""Tests that large pair tables are shuffled in compressed bundles, with the same results as a row-based shuffle."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairloom.operators.audit import verify
from pairloom.operators.preferences import listed_pairs
from pairloom.plans import bundles
from pairloom.plans.groups import Groups
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import (
    MAX_GROUP_ROWS_KEY,
    MAX_UNBUNDLED_ROWS_KEY,
    overridden,
)
from pairloom.solvers import components, in_task, policies
from tests.markets import (
    EDGE_CASE_NUMBERS,
    build_chain_market,
    create_edges_df,
    create_df,
    in_order,
    create_prefs_df,
    collect_sorted_rows,
)
from tests.test_shuffle_costs import plan_of


@pytest.fixture(autouse=True)
def always_bundled(spark):
    with overridden(spark, {MAX_GROUP_ROWS_KEY: 1000, MAX_UNBUNDLED_ROWS_KEY: 0}):
        yield


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of each intermediate table that is written."""
    captured_plans = []
    original_write = ScratchTables.write

    def capture_and_write(self, rows, *args):
        captured_plans.append(plan_of(rows))
        return original_write(self, rows, *args)

    monkeypatch.setattr(ScratchTables, "write", capture_and_write)
    return captured_plans


def moves_only_bundles(plan):
    return plan.count("Exchange") == plan.count("MapInArrow") > 0


def sum_shuffle_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    node_bytes = metric.get().value() if metric.isDefined() else 0
    return node_bytes + sum(
        sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
    )


def with_sizes(rows, groups):
    return groups.attach(rows, size=F.count("*"))


def test_bundling_preserves_nulls_extreme_values_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(bundles, "_GATHER_BYTES", 12_000)
    numbers = [None, *EDGE_CASE_NUMBERS]
    rows = 2 * [
        (key, n, flag, 0.1, None)
        for key in numbers
        for n in numbers
        for flag in (None, False, True)
    ]
    df = create_df(
        spark, rows, "key long, n long, flag boolean, `a score` double, nothing int"
    ).coalesce(1)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": len(rows) // 2}
    ):
        result_df = Groups.of(df, ["key"]).bundled().each(df, with_sizes)
        assert (
            moves_only_bundles(plan_of(result_df))
            and result_df.dtypes[:-1] == df.dtypes
        )
        assert collect_sorted_rows(result_df) == in_order((*row, 90) for row in rows)


def test_bundling_reduces_shuffle_bytes_by_more_than_half(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(5000), rng.randrange(5000), rng.randrange(9))
        for _ in range(40_000)
    ]
    df = create_df(spark, rows, "key long, other long, rank long")
    groups = Groups(["key"], size=len(rows))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        results = [
            grouping.each(df, with_sizes) for grouping in (groups, groups.bundled())
        ]
        assert collect_sorted_rows(results[0]) == collect_sorted_rows(results[1])
    unbundled_bytes, bundled_bytes = (
        sum_shuffle_bytes(result._jdf.queryExecution().executedPlan())
        for result in results
    )
    assert 0 < 2 * bundled_bytes < unbundled_bytes


def test_string_columns_and_very_wide_shuffles_are_not_bundled(spark):
    assert bundles.should_bundle(spark.range(1), 1000)
    assert not bundles.should_bundle(spark.range(1), 10**6)
    assert not bundles.should_bundle(spark.range(1).selectExpr("string(id)"), 1)


def test_listed_pairs_uses_bundled_shuffle(spark):
    market = {
        (1, 1): (3, 1),
        (1, 2): (2, None),
        (1, 3): (1, 7),
        (0, -1): (None, 2**63 - 1),
    }
    edges_df = listed_pairs(
        create_prefs_df(spark, market).union(create_prefs_df(spark, {(1, 1): (9, 9)})),
        clustered=True,
    )
    assert moves_only_bundles(plan_of(edges_df))
    assert collect_sorted_rows(edges_df) == in_order(
        (*pair, *ranks) for pair, ranks in market.items()
    )
    assert [row.acceptor_id for row in edges_df.collect() if row.proposer_id == 1] == [
        3,
        2,
        1,
    ]


def test_verify_and_restabilize_use_bundled_shuffle(spark, plans):
    edges_df = create_edges_df(spark, {(1, 1): (1, 1), (2, 1): (1, 1), (3, 3): (1, 1)})
    placements_df = create_df(
        spark, [(2, 1), (5, 5)], "proposer_id long, acceptor_id long"
    )
    report = verify(placements_df, edges_df).first()
    assert (report.pairs, report.unacceptable, report.blocking) == (2, 2, 1)
    assert collect_sorted_rows(policies.restabilize(placements_df, edges_df)) == [
        (2, 1, 1, 1, True),
        (3, 3, 1, 1, False),
    ]
    assert all(map(moves_only_bundles, plans))


def test_connected_component_labeling_uses_bundled_shuffle(spark, plans):
    market = build_chain_market([4, 4, 1])
    edges_df = create_edges_df(spark, market)
    labeled_df = components.with_pieces(edges_df, ScratchTables())
    assert labeled_df.columns == [
        *edges_df.columns,
        in_task.PIECE,
    ] and moves_only_bundles(plans[-1])
    assert collect_sorted_rows(labeled_df) == sorted(
        (p, a, *ranks, p - p % 4) for (p, a), ranks in market.items()
    )
