"""Tests that every query expressible in SQL matches its reference SQL."""

from __future__ import annotations

import pytest

from pairloom import queries
from tests.databases import assert_tables_equal

QUERIES = queries.get_queries_by_name()
STATEMENTS = queries.get_sql_by_name()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    assert_tables_equal(
        QUERIES[name](spark, tables.folder).toArrow(), tables.table(STATEMENTS[name])
    )
