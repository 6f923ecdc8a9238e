"""Read and write a folder of Parquet tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairloom.model import ACCEPTOR, CHANGE_SCHEMA, PROPOSER, side_name
from pairloom.operators.audit import get_recorded_pairs
from pairloom.operators.preferences import listed_pairs, mutual_pairs, to_side_prefs
from pairloom.plans.scratch import materialize
from pairloom.sources.instance_files import Instances


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the named table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_side(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Load ``proposer_prefs`` or ``acceptor_prefs`` as ``prefs``."""
    return to_side_prefs(load(spark, folder, f"{side}_prefs"), side)


def load_prefs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the union of both preference tables as ``prefs``."""
    return load_side(spark, folder, PROPOSER).unionByName(
        load_side(spark, folder, ACCEPTOR)
    )


def load_pairs(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the distinct pairs from ``placements`` or ``confirmations``."""
    return get_recorded_pairs(load(spark, folder, name))


def load_edges(spark: SparkSession, folder: str, one_sided: bool = False) -> DataFrame:
    """Load the market's mutual pairs, optionally including one-sided pairs, and materialize them for reuse."""
    build_pairs = listed_pairs if one_sided else mutual_pairs
    return materialize(build_pairs(load_prefs(spark, folder), clustered=True))


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``pref_changes`` change log, cast to the schema that the streaming jobs expect."""
    return load(spark, folder, "pref_changes").to(StructType.fromDDL(CHANGE_SCHEMA))


def load_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``list_lines``, the raw lines of two list files, and add a ``side`` column."""
    lines = load(spark, folder, "list_lines")
    return lines.withColumn("side", side_name(lines.is_proposer))


def load_instances(spark: SparkSession, folder: str) -> Instances:
    """Load instance files from their raw lines in ``instance_lines``."""
    return Instances(load(spark, folder, "instance_lines"))


def save(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    ``cluster_by`` sorts rows globally across files, which enables data skipping for filters on the leading
    column and avoids the many small files produced by partitioning on a high-cardinality column.
    """
    (df.orderBy(*cluster_by) if cluster_by else df).write.partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
