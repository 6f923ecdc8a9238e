"""Tests for the list, instance and pair file formats and the market generator, using files on disk."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pairloom.operators.preferences import normalize
from pairloom.plans.settings import overridden, parallelism
from pairloom.sources import generator, instance_files, list_files, nested_lists
from pairloom.sources.instance_files import Instances
from pairloom.sources.tables import load_prefs
from tests.markets import (
    PREFS_SCHEMA,
    create_df,
    collect_sorted_rows,
    read_text_lines,
    write_files,
)

ENTRY_COLUMNS = ["side", "agent_id", "candidate_id", "pref_rank", "pos"]


def test_read_lists_parses_ties_and_rejects_invalid_lines(spark, tmp_path):
    # The invalid lines are synthetic test data.
    folder = write_files(
        tmp_path,
        men_list="7: 4 -9 2\r\n3:\n1 2 3\n5: 1\n5: 2",
        women_list="1: -4 5 4\n2: x\n",
    )
    parsed = list_files.read_lists(spark, folder)
    assert collect_sorted_rows(parsed.prefs(), *ENTRY_COLUMNS) == [
        ("acceptor", 1, 4, 1, 0),
        ("acceptor", 1, 5, 2, 1),
        ("proposer", 3, None, None, None),
        ("proposer", 7, 2, 2, 2),
        ("proposer", 7, 4, 1, 0),
        ("proposer", 7, 9, 1, 1),
    ]
    assert collect_sorted_rows(parsed.rejected) == [
        ("acceptor", "2: x", "token"),
        ("proposer", "1 2 3", "colon"),
        ("proposer", "5: 1", "conflict"),
        ("proposer", "5: 2", "conflict"),
    ]


def test_very_long_line_is_not_truncated(spark, tmp_path):
    tokens = " ".join(
        f"{candidate} -{candidate + 1}" for candidate in range(1, 200_000, 2)
    )
    parsed = list_files.read_lists(
        spark,
        write_files(tmp_path, men_list=f"1: {tokens}", women_list=f"1: {tokens} 0"),
    )
    assert collect_sorted_rows(
        parsed.prefs().selectExpr("count(*)", "max(pref_rank)")
    ) == [(200_000, 100_000)]
    assert collect_sorted_rows(parsed.rejected, "side", "reason") == [
        ("acceptor", "token")
    ]


def test_list_file_round_trip_preserves_order_and_ties(spark, odd, tmp_path):
    prefs_df = load_prefs(spark, odd.folder).filter(
        "agent_id > 0 AND nvl(candidate_id, 1) > 0"
    )
    list_files.write_lists(prefs_df, str(tmp_path))
    assert collect_sorted_rows(
        list_files.read_lists(spark, str(tmp_path)).prefs(), *ENTRY_COLUMNS
    ) == collect_sorted_rows(normalize(prefs_df), *ENTRY_COLUMNS)


def test_non_positive_ids_are_skipped_and_reported(spark, tmp_path):
    entries = [(7, 0, 1), (7, 4, 1), (7, 9, 1), (8, -2, 1), (0, 3, 1), (-1, None, None)]
    prefs_df = create_df(
        spark, [("proposer", *entry) for entry in entries], PREFS_SCHEMA
    )
    list_files.write_lists(prefs_df, str(tmp_path))
    assert sorted(read_text_lines(tmp_path / "men.list")) == ["7: 4 -9", "8:"]
    assert collect_sorted_rows(
        list_files.find_unwritable_entries(prefs_df).drop("side")
    ) == [
        (-1, None, "owner_below_1"),
        (0, 3, "owner_below_1"),
        (7, 0, "candidate_below_1"),
        (8, -2, "candidate_below_1"),
    ]


def test_nesting_is_lossless_and_normalize_is_idempotent(spark, odd, group_mode):
    normalized_df = normalize(load_prefs(spark, odd.folder))
    expected = collect_sorted_rows(normalized_df, *ENTRY_COLUMNS)
    assert (
        collect_sorted_rows(
            nested_lists.explode_preferences(
                nested_lists.nest_preferences(normalized_df)
            ),
            *ENTRY_COLUMNS,
        )
        == expected
    )
    assert collect_sorted_rows(normalize(normalized_df), *ENTRY_COLUMNS) == expected


def test_instance_files_preserve_line_order_across_splits(spark, tmp_path, group_mode):
    lines = [
        "400 80 20",
        *(f"{candidate} -{candidate + 1}" for candidate in range(1, 801)),
    ]
    folder = write_files(
        tmp_path, **{"a b+c%_txt": "\n".join(lines), "small_txt": "1\n\n1\n1\n"}
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 600,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = instance_files.read_lines(spark, folder)
    assert collect_sorted_rows(
        lines_df.filter("instance_id = 'a b+c%.txt' AND line_no > 0").drop(
            "instance_id"
        )
    ) == [*enumerate(lines, start=1)]


def test_all_invalid_instance_files_are_reported(spark, tmp_path):
    # The invalid files are synthetic test data.
    invalid_files = {
        "void": "",
        "blank": " \n",
        "headless": "n\n1\n1",
        "short": "2 0 0\n1\n1\n1",
        "garbled": "1\n\n1\n1.5",
    }
    folder = write_files(tmp_path, sound="1\n1\n1", **invalid_files)
    assert collect_sorted_rows(
        Instances.read(spark, folder).invalid(), "instance_id", "status", "bad_line_no"
    ) == [
        ("blank", "empty", None),
        ("garbled", "token", 4),
        ("headless", "header", None),
        ("short", "count", None),
        ("void", "empty", None),
    ]


@pytest.mark.parametrize("tile_pairs", [40, 1 << 16])
def test_generated_lists_are_uniform_and_independent_of_parallelism(spark, tile_pairs):
    request_df = generator.create_single_request(spark, 200, 0.5, 0.3, draw_key=1)
    rows = collect_sorted_rows(generator.generate_lists(request_df, tile_pairs))
    with parallelism(spark, 7):
        assert (
            collect_sorted_rows(generator.generate_lists(request_df, tile_pairs))
            == rows
        )
    candidate_lists = [[abs(token) for token in tokens] for *_, tokens in rows]
    assert len(candidate_lists) == 400
    assert all(
        len(set(ids)) == len(ids) and abs(len(ids) - 100) < 6 * math.sqrt(50)
        for ids in candidate_lists
    )
    assert max(Counter(ids[0] for ids in candidate_lists).values()) < 15


def test_large_sparse_request_scales_with_output_size(spark):
    size = 100_000
    lists_df = generator.generate_lists(
        generator.create_single_request(spark, size, 1 - 3 / size, 0.0, draw_key=2)
    )
    for _, _, agent_count, mean_length, ties in collect_sorted_rows(
        generator.compute_list_stats(lists_df)
    ):
        assert (agent_count, mean_length, ties) == (
            size,
            pytest.approx(3 + math.exp(-3), abs=0.03),
            0,
        )
