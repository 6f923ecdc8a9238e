"""Tests for hot groups, skewed joins, intermediate tables and session settings."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pairloom.plans import folders, settings
from pairloom.plans.groups import (
    Groups,
    join_groups,
    detect_skew,
    semi_join_any,
    explode_range,
)
from pairloom.plans.scratch import ScratchTables, materialize, scratch_scope
from pairloom.plans.settings import MAX_GROUP_ROWS_KEY, overridden
from tests.markets import create_df, collect_sorted_rows

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@pytest.mark.parametrize(
    "limit, hot", [(10_000, False), (100, True), (0, True)], ids=["none", "two", "all"]
)
def test_group_results_are_independent_of_hot_key_threshold(spark, limit, hot):
    rng = random.Random(0)
    rows = [
        (rng.choice([7, -1, rng.randrange(9999)]), rng.randrange(5), row_id)
        for row_id in range(4000)
    ]
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(rows):
        entries_by_key[key].append(entry)
    expected = []
    for key, entries in entries_by_key.items():
        values = [value for value, _ in entries]
        for pos, (value, row_id) in enumerate(entries):
            tie_bounds = (
                values.index(value),
                values.index(value) + values.count(value) - 1,
            )
            dense_rank = sorted(set(values)).index(value) + 1
            expected.append(
                (
                    row_id,
                    pos,
                    dense_rank,
                    len(values),
                    *tie_bounds,
                    sum(values),
                    sum(values[: pos + 1]),
                )
            )

    df = create_df(spark, rows, "key long, value long, number long").replace(
        -1, None, "key"
    )
    with overridden(spark, {MAX_GROUP_ROWS_KEY: limit}):
        groups = Groups.of(df, ["key"])
    df = groups.rank(groups.place(df, "value", "number"), "value", "number")
    df = groups.running(
        groups.attach(df, total=F.sum("value")), ["pos"], {"so_far": F.col("value")}
    )
    assert groups.hot == hot
    columns = [
        "number",
        "pos",
        "choice_no",
        "length",
        "tie_pos",
        "tie_end",
        "total",
        "so_far",
    ]
    assert collect_sorted_rows(df, *columns) == sorted(expected)


def test_hot_key_is_detected_by_sampling_and_split_across_partitions(spark):
    df = spark.range(300_000).select("id", F.expr("IF(id % 3 = 0, 7, id) AS key"))
    with overridden(
        spark,
        {
            MAX_GROUP_ROWS_KEY: 50_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        estimated_rows, (by_key, by_id) = detect_skew(
            df, [["key"], ["id"]], ScratchTables()
        )
        with settings.parallelism(spark, 12):
            numbered_df = by_key.number(df, ["id"]).withColumn(
                "task", F.spark_partition_id()
            )
            partition_counts = collect_sorted_rows(
                numbered_df.filter("key = 7 AND pos >= 0").groupBy("task").count(),
                "count",
            )
    assert estimated_rows == pytest.approx(300_000, rel=0.1)
    assert (by_key.hot, by_id.hot) == (True, False)
    assert max(partition_counts)[0] < 50_000


def test_skewed_join_between_aggregations_is_split(spark):
    df = spark.range(0, 60_000, 1, 6).select(
        "id", F.expr("IF(id % 2 = 0, 7, id) AS key")
    )
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, skew_join_config), settings.parallelism(spark, 40):
        joined_df = (
            join_groups(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_semi_join_any_returns_each_row_once(spark):
    df = create_df(spark, [(1, 1), (1, 2), (2, 2), (3, 3)], "a long, b long")
    a_keys_df = create_df(spark, [(1,), (1,)], "a long")
    b_keys_df = create_df(spark, [(2,), (2,), (9,)], "b long")
    assert collect_sorted_rows(semi_join_any(df, b_keys_df)) == [(1, 2), (2, 2)]
    assert collect_sorted_rows(semi_join_any(df, a_keys_df, b_keys_df)) == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]


def test_explode_range_crosses_chunk_boundaries(spark):
    counts_df = create_df(spark, [(1,), (4096,), (9000,)], "n long")
    assert collect_sorted_rows(explode_range(counts_df, F.col("n"), "at")) == [
        (n, i) for n in (1, 4096, 9000) for i in range(n)
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    shared_dir = Path(folders.get_shared_dir(spark))
    outer_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope():
        assert materialize(outer_df).count() == 3
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_session_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_reuses_shared_dir_without_setting_checkpoint_dir():
    local_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert folders.get_shared_dir(local_session) == folders.get_shared_dir(
        local_session
    )
    assert (
        Path(folders.get_shared_dir(local_session).removeprefix("file:")).is_dir()
        and not local_session.conf
    )


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), settings.parallelism(spark, 11):
        with settings.window_chain(spark.range(3), 10**9) as chain_df:
            assert settings.get_shuffle_partitions(chain_df.sparkSession) == 11
            assert (
                chain_df.sparkSession.conf.get(AQE_ENABLED_KEY)
                == "false"
                != spark.conf.get(AQE_ENABLED_KEY)
            )
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
