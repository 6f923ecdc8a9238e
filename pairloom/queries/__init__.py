"""Predefined queries over a directory of Parquet tables. Each takes (spark, tables) and returns a DataFrame.

Queries that write output accept an ``out`` directory, which defaults to a new directory on shared storage.
The ``*_sql`` modules hold the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from pairloom.queries import (
    audits,
    changes,
    files,
    learning,
    matching,
    preferences,
    reports,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by function name."""
    return {
        name: query
        for module in (preferences, files, audits, matching, reports, changes, learning)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_by_name() -> dict[str, str]:
    """Return the reference SQL by query name, for queries with a unique correct result expressible in SQL."""
    statements = {}
    for name, query in get_queries_by_name().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), f"{name.upper()}_SQL", None)
        ):
            statements[name] = sql
    return statements
