"""Helpers for running vectorized Arrow and NumPy code on executors in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence

CHUNK_BYTES = 1 << 20


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows holding about ``chunk_bytes`` bytes in column ``by``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch[by], chunk_bytes):
                yield from _table(func(batch[chunk_slice]), arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that each group fits in a task's memory."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return groups.applyInArrow(lambda group: _table(func(group), arrow_schema), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``left`` group and the possibly empty ``right`` group with the same key."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: _table(
            func(left_group, right_group) if len(left_group) else [], arrow_schema
        ),
        schema,
    )


def rows_to_columns(rows: Iterator[tuple] | Sequence[tuple]) -> Columns:
    """Transpose rows into columns."""
    return [list(column) for column in zip(*rows)]


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a string or binary array into slices that exceed ``chunk_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
        )
    ]


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``targets``, returning a membership mask and the leftmost insertion indices."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(len(targets), bool)
    )
    return found, indices


def as_bytes(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert strings to UTF-8 bytes, treating nulls as empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def pack_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``items`` delimited by ``offsets`` into one binary value, without a Python loop."""
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * item_bytes).astype(np.int64)),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary_array``, returning the flattened items and the offsets that delimit each value."""
    dtype = np.dtype(dtype)
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    items = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return items, (offsets - offsets[0]) // dtype.itemsize


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(columns), schema=arrow_schema)
        if len(columns)
        else arrow_schema.empty_table()
    )
