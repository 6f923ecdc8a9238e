"""Key lookups in large Parquet tables, using hash buckets and partition pruning to avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.plans.folders import list_dir, get_path_size
from pairloom.plans.groups import union_by_name
from pairloom.plans.scratch import COMPRESSION_CODEC
from pairloom.plans.settings import get_max_bucket_bytes


def write_bucketed_copies(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write a hidden, hash-partitioned copy of a table for each key column, unless it fits in one bucket.

    The bucket count is a power of two, so a bucket ID in a larger table maps to one in a smaller table by modulo.
    """
    num_buckets = (
        1 << (get_path_size(spark, path) // get_max_bucket_bytes(spark)).bit_length()
    )
    for key in keys if num_buckets > 1 else ():
        df = spark.read.parquet(path).withColumn(
            "_bucket", _bucket(F.col(key), num_buckets)
        )
        writer = df.hint("rebalance", "_bucket").write.partitionBy("_bucket")
        writer.parquet(f"{path}/_by_{key}/{num_buckets}", compression=COMPRESSION_CODEC)


def scan_buckets(
    paths: Sequence[str], schema: StructType, key: str, wanted: DataFrame
) -> DataFrame:
    """Read the buckets that match the ``key`` values in ``wanted``. Unbucketed tables are read in full.

    Only distinct bucket IDs are collected to the driver, so their number is roughly bounded by the file count.
    """
    spark = wanted.sparkSession
    bucket_counts = {
        path: int(name)
        for path in paths
        for name in list_dir(spark, f"{path}/_by_{key}")
    }
    unbucketed_paths = [path for path in paths if path not in bucket_counts]
    scans = (
        [spark.read.schema(schema).parquet(*unbucketed_paths)]
        if unbucketed_paths
        else []
    )
    if bucket_counts:
        bucket_rows = (
            wanted.select(
                _bucket(
                    F.col(key).cast(schema[key].dataType), max(bucket_counts.values())
                )
            )
            .distinct()
            .collect()
        )
        for path, num_buckets in bucket_counts.items():
            bucket_ids_sql = (
                ", ".join(
                    map(
                        str, sorted({bucket % num_buckets for (bucket,) in bucket_rows})
                    )
                )
                or "NULL"
            )
            bucketed_df = spark.read.schema(schema).parquet(
                f"{path}/_by_{key}/{num_buckets}"
            )
            scans.append(
                bucketed_df.filter(f"_bucket IN ({bucket_ids_sql})").drop("_bucket")
            )
    return union_by_name(*scans)


def _bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))
