"""Shuffle numeric tables as bundles: small Parquet blobs of rows with the same target partition.

Spark compresses shuffle data in its in-memory row format, which uses eight bytes per field. Sorting and
columnar encoding reduce IDs and ranks to a fraction of that size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARE = "_share"

_NUMBERS = {"boolean", "int", "bigint", "double"}
# Buffer size at which a task flushes its input batches into bundles.
_GATHER_BYTES = 64 << 20
# Below this many rows per bundle, the Parquet metadata overhead outweighs the savings.
_LEAST_ROWS = 100


def should_bundle(df: DataFrame, num_partitions: int) -> bool:
    """Check that all columns are supported numeric or boolean types and that a task can fill a bundle per partition."""
    can_fill_bundles = _GATHER_BYTES >= num_partitions * _LEAST_ROWS * 8 * len(
        df.columns
    )
    return can_fill_bundles and all(dtype in _NUMBERS for _, dtype in df.dtypes)


def repartition_in_bundles(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition rows by ``keys`` using a bundled shuffle, and add the partition ID as the ``SHARE`` column.

    Windows and aggregations that include ``SHARE`` in their keys need no further shuffle.
    """
    col_names = [f"c{index}" for index in range(len(df.columns))]
    routed_df = df.withColumn(SHARE, F.pmod(F.hash(*keys), F.lit(num_partitions))).toDF(
        *col_names, SHARE
    )
    bundles_df = routed_df.mapInArrow(
        partial(_bundle_batches, key=col_names[df.columns.index(keys[0])]),
        f"{SHARE} int, bundle binary",
    )

    schema = routed_df.drop(SHARE).schema
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(
        ArrayType(
            StructType(
                [StructField(field.name, ArrayType(field.dataType)) for field in schema]
            )
        )
    )
    def unbundle(bundles: pa.Array) -> pa.Scalar:
        return pa.ListArray.from_arrays(
            [0, len(bundles)], _decode_bundle_columns(bundles, arrow_schema)
        )[0]

    # Decode with an aggregate UDF, one bundle per group, because Spark loses the output partitioning after a scalar UDF.
    by_bundle = bundles_df.repartitionById(num_partitions, SHARE).groupBy(
        SHARE, F.crc32("bundle")
    )
    decoded_df = by_bundle.agg(unbundle("bundle").alias("opened")).select(
        SHARE, F.explode("opened").alias("arrays")
    )
    zipped = F.arrays_zip(*[F.col(f"arrays.{name}") for name in col_names])
    return decoded_df.select(F.inline(zipped), SHARE).toDF(*df.columns, SHARE)


def _bundle_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        populated_cols = [
            name
            for name in table.column_names
            if name == key or table[name].null_count < len(table)
        ]
        table = (
            table.select(populated_cols)
            .combine_chunks()
            .sort_by([(SHARE, "ascending"), (key, "ascending")])
        )
        partition_ids, offsets, sizes = np.unique(
            table[SHARE].to_numpy(), return_index=True, return_counts=True
        )
        bundles = [
            _serialize_table(table.slice(offset, size).drop_columns(SHARE), key)
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch({SHARE: partition_ids, "bundle": bundles})


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table, key: str) -> bytes:
    integer_cols = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    encodings = {
        name: "DELTA_BINARY_PACKED" if name == key else "BYTE_STREAM_SPLIT"
        for name in integer_cols
    }
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def _decode_bundle_columns(bundles: pa.Array, fields: pa.Schema) -> pa.StructArray:
    """Decode each bundle into one array per column. All-null columns become empty arrays, which ``arrays_zip`` pads."""
    tables = [
        pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(use_threads=False)
        for bundle in bundles
    ]

    def build_list_array(field: pa.Field) -> pa.ListArray:
        name = field.name
        empty_array = pa.array([], field.type)
        chunks = [
            table[name].combine_chunks() if name in table.schema.names else empty_array
            for table in tables
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, chunks)]), pa.concat_arrays([empty_array, *chunks])
        )

    return pa.StructArray.from_arrays(
        [build_list_array(field) for field in fields], fields.names
    )
