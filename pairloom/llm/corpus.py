"""Helpers for the corpus table and the intermediate tables derived from it."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import overridden, get_shuffle_partitions

# Shuffle files can be larger than the corpus, so clean them up as soon as their table is written. Small Arrow
# batches leave Python worker memory free for loaded models.
_STORE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class CorpusSize(NamedTuple):
    documents: int
    text_bytes: int


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def measure(docs: DataFrame) -> CorpusSize:
    """Count the documents and text bytes of a corpus in one pass."""
    return CorpusSize(
        *docs.agg(
            F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
        ).first()
    )


def choose_partition_count(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the partition count needed to meet ``target_size``, but at least the number of shuffle partitions."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / target_size))


def store(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Materialise an intermediate table, using Spark settings tuned for full-corpus passes."""
    with overridden(df.sparkSession, _STORE_CONF):
        return scratch.write(df)
