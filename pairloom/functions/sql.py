"""Helpers for building named columns from SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> dict[str, Column]:
    """Parse SQL expressions into a mapping for ``DataFrame.withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
