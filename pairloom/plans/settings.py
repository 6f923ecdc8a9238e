"""Spark session settings that limit the workload of a single task."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pairloom.model import InvalidOption

MAX_GROUP_ROWS_KEY = "spark.pairloom.maxGroupRows"
MAX_COMPONENT_ROWS_KEY = "spark.pairloom.maxPieceRows"
MAX_STALLED_ROWS_KEY = "spark.pairloom.maxStalledRows"
MAX_TASK_ROWS_KEY = "spark.pairloom.maxTaskRows"
MAX_UNBUNDLED_ROWS_KEY = "spark.pairloom.maxLooseRows"
MAX_BUCKET_BYTES_KEY = "spark.pairloom.maxBucketBytes"

# Optional settings for iterative jobs that can only be applied at session creation: cache generated
# code across epochs and micro-batches, and skip call site capture for every column expression.
SESSION_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Minimum row count that justifies the overhead of a separate task.
_MIN_TASK_ROWS = 20_000

# Idle auxiliary sessions, cached for reuse because each session compiles its own generated code.
_auxiliary_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a window partition; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "1000000"))


def get_max_component_rows(spark: SparkSession) -> int:
    """Return the maximum pairs in a connected component that a task may solve in memory; 0 disables this."""
    return int(spark.conf.get(MAX_COMPONENT_ROWS_KEY, "1000000"))


def get_max_stalled_rows(spark: SparkSession) -> int:
    """Return the row limit for processing a whole stalled market each round; above it, only offers are processed."""
    return int(spark.conf.get(MAX_STALLED_ROWS_KEY, "1000000"))


def get_max_unbundled_rows(spark: SparkSession) -> int:
    """Return the maximum pairs shuffled as individual rows; larger tables are shuffled in compressed bundles."""
    return int(spark.conf.get(MAX_UNBUNDLED_ROWS_KEY, "1000000"))


def get_max_bucket_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum bytes scanned for a single-key lookup in a stored table."""
    return int(spark.conf.get(MAX_BUCKET_BYTES_KEY, str(32 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def estimate_partition_count(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count that lets each task sort in memory, or None if a single task is enough.

    Adaptive query execution sizes partitions by compressed bytes, which greatly underestimates the in-memory size
    of narrow rows. The count is rounded up to full task waves and capped at any limit set by ``parallelism``.
    """
    num_tasks = rows / int(spark.conf.get(MAX_TASK_ROWS_KEY, "1000000"))
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= 1:
        return None
    num_partitions = num_cores * math.ceil(num_tasks / num_cores)
    return min(
        num_partitions,
        int(spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or num_partitions),
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. Settings whose value is ``None`` are ignored."""
    original_settings = {
        key: spark.conf.get(key, None)
        for key, value in settings.items()
        if value is not None
    }
    try:
        for key in original_settings:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism(
    spark: SparkSession, max_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily cap the number of shuffle partitions; ``None`` is a no-op."""
    if max_partitions is not None and max_partitions < 1:
        raise InvalidOption(f"parallelism must be at least 1, not {max_partitions}")
    return overridden(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: max_partitions,
            _INITIAL_PARTITIONS_KEY: max_partitions,
        },
    )


@contextmanager
def window_chain(chain: DataFrame, rows: int) -> Iterator[DataFrame]:
    """Yield ``chain`` in an auxiliary session tuned for a long sequence of window operations.

    The plan should process about ``rows`` rows and have no joins or hot keys. Adaptive query execution would
    replan the whole chain after each stage just to coalesce small partitions, so the partition count is derived
    from the known size instead. Each window also breaks whole-stage codegen, which then costs more to compile
    than it saves; expression codegen stays enabled. All other settings are copied from the chain's original
    session, which is not modified.
    """
    spark = chain.sparkSession
    view_name = f"window_chain_{uuid.uuid4().hex}"
    auxiliary_session = _auxiliary_sessions.pop(spark, None) or spark.newSession()
    settings = dict(
        spark.conf.getAll.items() - auxiliary_session.conf.getAll.items()
    ) | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        _SHUFFLE_PARTITIONS_KEY: min(
            get_shuffle_partitions(spark), rows // _MIN_TASK_ROWS + 2
        ),
    }
    chain.createGlobalTempView(view_name)
    try:
        with overridden(auxiliary_session, settings):
            yield auxiliary_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
        _auxiliary_sessions[spark] = auxiliary_session
