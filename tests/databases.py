"""A DuckDB reference database over a directory of Parquet tables."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa

from pairloom.queries import shared_sql
from tests.markets import in_order


class ReferenceDatabase:
    def __init__(self, folder):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def table(self, sql):
        return self._connection.sql(sql).to_arrow_table()

    def rows(self, *sql_parts):
        """Return the rows of a query that may use the main market's ``owners``, ``entries`` and ``mutual`` CTEs."""
        return self._connection.execute(
            shared_sql.build_statement(shared_sql.MARKET_CTE, *sql_parts)
        ).fetchall()

    def market(self, *sql_parts):
        """Build a market from (proposer, acceptor, both ranks) rows, by default the main market's mutual pairs."""
        return {
            (p, a): tuple(ranks)
            for p, a, *ranks in self.rows(*sql_parts or ["FROM mutual"])
        }

    def markets(self, *sql_parts):
        markets_by_key = defaultdict(dict)
        for key, proposer, acceptor, *ranks in self.rows(*sql_parts):
            markets_by_key[key][proposer, acceptor] = tuple(ranks)
        return markets_by_key

    def proposers(self):
        return sorted(
            agent
            for (agent,) in self.rows("SELECT DISTINCT proposer_id FROM proposer_prefs")
        )

    def proposer_lists(self):
        prefs = defaultdict(dict)
        for _, proposer, acceptor, rank in self.rows(
            "FROM entries WHERE side = 'proposer'"
        ):
            prefs[proposer][acceptor] = rank
        return prefs


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    assert _get_column_types(actual) == _get_column_types(expected)
    assert _get_normalized_rows(actual) == _get_normalized_rows(expected)


def _get_column_types(table):
    return [
        (field.name, str(field.type).split("<")[0].split("[")[0])
        for field in table.schema
    ]


def _get_normalized_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return in_order(
        zip(*[map(_normalize_value, column.to_pylist()) for column in columns])
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
