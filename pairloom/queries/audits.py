"""Queries that audit the matching in ``placements`` and ``confirmations`` against the stored preference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairloom.operators import audit
from pairloom.sources.tables import load_edges, load_pairs, load_prefs


def verify_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row with the pair count, the count of each violation type and a validity flag."""
    edges = load_edges(spark, tables, one_sided=True)
    return audit.verify(
        _placed(spark, tables), edges, load_pairs(spark, tables, "confirmations")
    )


def unacceptable_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the placed pairs in which one agent is missing from the other's preference list."""
    return audit.unacceptable_pairs(_placed(spark, tables), load_prefs(spark, tables))


def inconsistent_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mismatches between ``placements`` and ``confirmations``."""
    return audit.inconsistent_pairs(
        _placed(spark, tables), load_pairs(spark, tables, "confirmations")
    )


def preferred_alternatives(spark: SparkSession, tables: str) -> DataFrame:
    """Return the candidates that each agent strictly prefers to its partner."""
    return audit.preferred_alternatives(
        _placed(spark, tables), load_prefs(spark, tables)
    )


def blocking_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs in which both agents prefer each other to their current assignments."""
    return audit.blocking_pairs(
        _placed(spark, tables), load_edges(spark, tables, one_sided=True)
    )


def enlargeable_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the placed pairs that could be split into two pairs with unmatched agents."""
    return audit.enlargeable_pairs(_placed(spark, tables), load_edges(spark, tables))


def estimate_blocking_share(
    spark: SparkSession, tables: str, error: float = 0.01
) -> DataFrame:
    """Estimate the fraction of mutual pairs that are blocking, to within ``error``, from a deterministic sample."""
    return audit.estimate_blocking_share(
        _placed(spark, tables), load_prefs(spark, tables), error
    )


def _placed(spark: SparkSession, tables: str) -> DataFrame:
    return load_pairs(spark, tables, "placements")
