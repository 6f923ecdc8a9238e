"""Intermediate tables materialized on shared storage.

Writing a table and reading it back truncates the lineage, survives executor loss and gives the
planner accurate size statistics, whereas estimates would multiply with every join in a loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pairloom.plans.folders import resolve_hadoop_path, new_unique_path

# Codec for tables that only this library reads. It compresses ID columns much better than the default.
COMPRESSION_CODEC = "zstd"

_scratch_scope: ContextVar[list[ScratchTables] | None] = ContextVar(
    "scratch_scope", default=None
)


class ScratchTables:
    """Tracks the intermediate tables of one computation. Remaining tables are deleted on application exit."""

    def __init__(self) -> None:
        self._tables: dict[str, DataFrame] = {}
        if (scope := _scratch_scope.get()) is not None:
            scope.append(self)

    def write(self, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Write ``df`` to a new scratch table and return a scan of it, in the ``spark`` session if given."""
        spark = spark or df.sparkSession
        path = new_unique_path(spark, "scratch")
        df.write.parquet(path, compression=COMPRESSION_CODEC)
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
        self._tables[path] = spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def path_of(self, df: DataFrame) -> str:
        """Return the storage path of a DataFrame returned by ``write``."""
        return next(path for path, stored_df in self._tables.items() if stored_df is df)

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables written by this instance except the given ones."""
        for path, df in list(self._tables.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
                file_system.delete(hadoop_path, True)
                file_system.cancelDeleteOnExit(hadoop_path)
                del self._tables[path]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that downstream steps can reuse it without recomputation."""
    return ScratchTables().write(df)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new temporary directory, which is deleted when the context exits."""
    path = new_unique_path(spark, "scratch")
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables of every ``ScratchTables`` created in the context. Long-running jobs need this."""
    token = _scratch_scope.set([])
    try:
        yield
    finally:
        for scratch in _scratch_scope.get():
            scratch.keep_only()
        _scratch_scope.reset(token)
