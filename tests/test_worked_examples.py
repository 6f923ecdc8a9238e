"""Query tests against a small synthetic market with hand-computed expected rows.

The preference lists, written as candidate@rank, are::

    proposer 1: 1@1 2@1 3@3     acceptor 1: 1@1 3@1 2@2
    proposer 2: 1@1 2@2         acceptor 2: 2@1 1@2 6@2
    proposer 3: 1@2 4@4 9@7     acceptor 3: 1@1 4@2
    proposer 4:                 acceptor 4:
    proposer 5: 3@1
    proposer 6: 2@1

With ties broken by lowest id, the stable matching is (1, 1) and (2, 2). The placements are (1, 2), (2, 1), (3, 4).
"""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from pairloom import queries
from pairloom.solvers import policies
from tests.markets import (
    PAIRS_SCHEMA,
    create_arrow_table,
    create_edges_df,
    create_df,
    parse_market,
    collect_sorted_rows,
)
from tests.odd_tables import get_schemas

P, A = "proposer", "acceptor"

INPUT_TABLES = {
    "proposer_prefs": [
        *[(1, 1, 1), (1, 2, 1), (1, 3, 3)],
        *[(2, 1, 5), (2, 1, 1), (2, 2, 2)],
        *[(3, 1, 2), (3, 4, 4), (3, 9, 7)],
        *[(4, None, None), (5, 3, 1), (6, 2, 1), (6, None, None)],
    ],
    "acceptor_prefs": [
        *[(1, 1, 1), (1, 3, 1), (1, 2, 2)],
        *[(2, 2, 1), (2, 1, 2), (2, 6, 2)],
        *[(3, 1, 1), (3, 4, 2), (4, 3, None)],
    ],
    "placements": [(1, 2), (1, 2), (2, 1), (3, 4), (6, None)],
    "confirmations": [(1, 3), (2, 1), (3, 6), (4, 3)],
    "pair_ratings": [
        *[(1, 1, 1, 5, 9, 10), (2, 1, 1, 8, None, 20), (3, 1, 2, 8, 4, 10)],
        *[
            (4, 2, 1, 7, 9, 10),
            (4, 2, 1, 7, 9, 10),
            (5, 2, 2, 3, 6, 10),
            (6, 3, 4, None, 2, 10),
        ],
    ],
    "orders": [(10, 0), (11, 1), (12, None)],
    "lineitem": [
        *[(10, 0, 0.1, 1.0), (10, 0, 0.02, 3.0), (10, 5, 0.05, 9.0)],
        *[
            (11, 0, 0.04, 4.0),
            (11, 5, math.nan, 50.0),
            (12, 5, 0.1, 99.0),
            (13, 5, 0.1, 99.0),
        ],
    ],
    "agent_lists": [
        *[(1, True, [(1, 4), (1, 5), (2, 6)])] * 2,
        (1, False, [(2, 4), None, (None, 5), (1, 4), (4, 6)]),
        (2, True, None),
    ],
    "instance_lines": [
        *[
            (1, *line)
            for line in enumerate([" 2 50 20", "1 -2 1", "", "1 3", "1 2", "1"])
        ],
        *[(2, *line) for line in enumerate(["2", "1"])],
    ],
}

EXPECTED_ROWS = {
    "unacceptable_pairs": [(3, 4, A)],
    "inconsistent_pairs": [(2, 1, None), (3, 4, 1), (6, None, 3)],
    "verify_matching": [(3, 1, 3, 0, 1, False)],
    "enlargeable_pairs": [(1, 2, 3, 6)],
    "preferred_alternatives": [
        *[
            (A, 1, 1, 1, 2),
            (A, 1, 3, 1, 2),
            (A, 2, 2, 1, 2),
            (A, 3, 1, 1, None),
            (A, 3, 4, 2, None),
        ],
        *[(P, 3, 1, 2, 4), (P, 5, 3, 1, None), (P, 6, 2, 1, None)],
    ],
    "tie_groups": [
        *[
            (A, 1, 1, 2, [1, 3]),
            (A, 1, 2, 1, [2]),
            (A, 2, 1, 1, [2]),
            (A, 2, 2, 2, [1, 6]),
        ],
        *[
            (A, 3, 1, 1, [1]),
            (A, 3, 2, 1, [4]),
            (P, 1, 1, 2, [1, 2]),
            (P, 1, 3, 1, [3]),
        ],
        *[
            (P, 2, 1, 1, [1]),
            (P, 2, 2, 1, [2]),
            (P, 3, 2, 1, [1]),
            (P, 3, 4, 1, [4]),
            (P, 3, 7, 1, [9]),
        ],
        *[(P, 5, 1, 1, [3]), (P, 6, 1, 1, [2])],
    ],
    "empty_lists": [(A, 4), (P, 4)],
    "preference_stats": [(A, 4, 8 / 4, 2 / 4), (P, 6, 10 / 6, 1 / 6)],
    "transpose_preferences": [
        *[
            (1, 1, 0, 1),
            (1, 2, 1, 1),
            (1, 3, 2, 2),
            (2, 1, 0, 1),
            (2, 2, 1, 2),
            (2, 6, 2, 1),
        ],
        *[(3, 1, 0, 3), (3, 5, 1, 1), (4, 3, 0, 4), (9, 3, 0, 7)],
    ],
    "one_sided_entries": [
        (A, 3, 4, 2, "empty_list"),
        (P, 3, 4, 4, "empty_list"),
        (P, 3, 9, 7, "unknown_agent"),
        (P, 5, 3, 1, "not_listed"),
    ],
    "acceptor_demand": [
        (1, 3, 3, 2, 1),
        (2, 3, 2, 1, 1),
        (3, 2, 1, 1, None),
        (4, 1, 0, 1, None),
        (9, 1, 0, 1, None),
    ],
    "unmatched_reasons": [
        *[
            (A, 3, 2, 1, "outranked"),
            (A, 4, 0, 0, "empty_list"),
            (P, 3, 3, 1, "lost_tie"),
        ],
        *[
            (P, 4, 0, 0, "empty_list"),
            (P, 5, 1, 0, "not_listed_back"),
            (P, 6, 1, 1, "outranked"),
        ],
    ],
    "partner_rank_profile": [
        *[("placed", A, 0, 2, 2 / 4), ("placed", A, 2, 2, 2 / 4)],
        *[
            ("placed", P, 0, 3, 3 / 6),
            ("placed", P, 1, 2, 2 / 6),
            ("placed", P, 2, 1, 1 / 6),
        ],
        *[("stable", A, 0, 2, 2 / 4), ("stable", A, 1, 2, 2 / 4)],
        *[
            ("stable", P, 0, 4, 4 / 6),
            ("stable", P, 1, 1, 1 / 6),
            ("stable", P, 2, 1, 1 / 6),
        ],
    ],
    "shortlist_sweep": [(1, 6, 2, 1), (3, 10, 2, 0), (5, 10, 2, 0)],
    "match_leftover_agents": [(1, 2, "kept"), (3, 1, "new")],
    "restabilize_placements": [(1, 1, "moved"), (2, 2, "moved"), (3, None, "dropped")],
    "lookup_ranks": [
        *[
            (1, 1, 1, True, 1, True, 1),
            (2, 1, 1, True, 1, True, 1),
            (3, 1, 2, True, 1, True, 2),
        ],
        *[
            (4, 2, 1, True, 1, True, 2),
            (5, 2, 2, True, 2, True, 1),
            (6, 3, 4, True, 4, False, None),
        ],
    ],
    "rank_by_score": [
        *[
            (A, 1, 1, 9, 1, 0),
            (A, 1, 2, 9, 1, 1),
            (A, 2, 1, 4, 2, 1),
            (A, 2, 2, 6, 1, 0),
            (A, 4, 3, 2, 1, 0),
        ],
        *[
            (P, 1, 1, 8, 1, 0),
            (P, 1, 2, 8, 1, 1),
            (P, 2, 1, 7, 1, 0),
            (P, 2, 2, 3, 2, 1),
        ],
    ],
    "match_from_scores": [(1, 1, 8, 9), (2, 2, 3, 6)],
    "match_customers_to_parts": [(0, 5, 0.05, 9.0), (1, 0, 0.04, 4.0)],
    "audit_agent_lists": [
        (False, 1, 5, 2, 1, False, False),
        (True, 1, 3, 0, 0, True, True),
        (True, 2, 0, 0, 0, True, True),
    ],
    "instance_profile": [(1, "2 50 20", 2, 7, 3, 1 / 4, 1 / 3)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, schema in get_schemas().items():
        pq.write_table(
            create_arrow_table(INPUT_TABLES.get(table_name, []), schema),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert (
        collect_sorted_rows(queries.get_queries_by_name()[name](spark, folder))
        == EXPECTED_ROWS[name]
    )


def test_restabilize_keeps_existing_placement_on_tie_and_matches_rejected_proposer_to_next_choice(
    spark,
):
    edges_df = create_edges_df(spark, parse_market("1: 1 2; 2: 1", "1: 1 -2; 2: 1"))
    placements_df = create_df(spark, [(2, 1)], PAIRS_SCHEMA)
    assert collect_sorted_rows(
        policies.classify_placement_changes(
            placements_df, policies.restabilize(placements_df, edges_df)
        )
    ) == [(1, 2, "new"), (2, 1, "kept")]
