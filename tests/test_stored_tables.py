"""Tests for versioned tables, the preference store and the matching store."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pairloom.sources.stored_lists import PreferenceStore
from pairloom.sources.stored_matching import MatchingStore
from pairloom.sources.versioned import VersionedTable
from pairloom.streaming.base import StreamJob
from tests.markets import PAIRS_SCHEMA, create_df, create_prefs_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key long, value long"


def test_upserts_deletions_and_compaction(spark, tmp_path):
    table, expected = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2), {}
    batches = [
        ({1: 1, 2: 2}, [9]),
        ({2: None, 3: 3}, [1]),
        ({3: 30}, [3]),
        ({1: 10}, [2]),
        ({}, [3]),
    ]
    for version, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(
            version,
            create_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
            create_df(spark, zip(deleted_keys), "key long"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert dict(collect_sorted_rows(table.read())) == expected
        lookup_keys_df = create_df(spark, [(1,), (3,), (3,)], "key long")
        assert collect_sorted_rows(table.read(lookup_keys_df)) == [
            (key, expected[key]) for key in (1, 3) if key in expected
        ]
    assert sorted(int(Path(path).name.split("-")[0]) for path in table.obsolete()) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(
        0, spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    for version in range(1, 7):
        table.upsert(
            version,
            create_df(spark, [(0, version)], KEY_VALUE_SCHEMA),
            create_df(spark, [(version,)], "key long"),
        )
    assert collect_sorted_rows(table.read().filter("key <= 6")) == [(0, 6)]
    assert table.read().count() == 50_000 - 6
    assert (len(list(tmp_path.glob("*-full-*"))), len(table.obsolete())) == (1, 2 * 4)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (1, 2, 2, 1):
        table.append(version, create_df(spark, [(version, 0)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 0)]


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(0, create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            1,
            spark.range(2).selectExpr(
                "id AS key", "IF(id = 0, id, raise_error('stopped')) AS value"
            ),
        )
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [(1, 1)])
    table.upsert(1, create_df(spark, [(1, 5)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path), ["key"]).read()
    ) == [(1, 5)]


@pytest.mark.parametrize("compact_after", [1, 16])
def test_late_and_duplicate_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, tmp_path, compact_after
):
    store = PreferenceStore(spark, str(tmp_path), compact_after)
    store.initialize(create_prefs_df(spark, {(1, 1): (1, 1), (1, 2): (2, None)}))
    newer_df = create_df(
        spark,
        [(1, True, 1, 1, None, 20, 20), (2, True, 1, 2, 5, 20, 20)],
        StreamJob.SCHEMA,
    )
    late_rows = [
        (3, True, 1, 1, 9, 10, 99),
        (4, True, 1, 2, 9, 10, 99),
        (5, False, 1, 2, 9, 10, 99),
    ]
    for changes_df in (
        newer_df,
        create_df(spark, late_rows, StreamJob.SCHEMA),
        create_df(spark, late_rows * 2, StreamJob.SCHEMA),
    ):
        store.merge(changes_df)
    store.initialize(create_prefs_df(spark, {}))
    assert collect_sorted_rows(store.entries()) == [
        ("acceptor", 1, 1, 1, None),
        ("acceptor", 2, 1, 9, 5),
        ("proposer", 1, 2, 5, 2),
    ]


def test_matching_update_returns_diff_and_preserves_earlier_snapshot(spark, tmp_path):
    store = MatchingStore(spark, str(tmp_path))
    old_pairs = [(1, 1), (2, 2), (3, 3)]
    new_pairs = [(1, 1), (2, 3), (4, 2)]
    store.initialize(create_df(spark, old_pairs, PAIRS_SCHEMA))
    snapshot_df = store.pairs()
    diff_df = store.change_to(create_df(spark, new_pairs, PAIRS_SCHEMA))
    assert collect_sorted_rows(diff_df) == [
        (2, 2, 3, "moved"),
        (3, 3, None, "lost"),
        (4, None, 2, "gained"),
    ]
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(store.pairs())) == (
        old_pairs,
        new_pairs,
    )
