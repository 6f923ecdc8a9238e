"""Near-duplicate detection for embeddings, using tiled int8 matrix products with bounded quantisation error."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.llm.batches import Columns, map_groups
from pairloom.llm.components import (
    union_adjacency_matrix,
    find_connected_components,
    tile_pairs,
    split_tile_pair,
)
from pairloom.llm.corpus import store
from pairloom.plans.groups import join_groups
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import get_shuffle_partitions

_INT8_MAX = 127
# Maximum vector elements per tile. Shorter vectors count as the minimum width, which also caps the rows per tile.
_TILE_COMPONENTS, _LEAST_WIDTH = 1 << 22, 128
# Batch sizes: rows of each tile per matrix product, and vector elements per full-precision recheck.
_SLAB_ROWS, _SLAB_COLUMNS = 256, 2048
_RECHECK_COMPONENTS = 1 << 18
# Well above the rounding error of the few float32 operations used to compute a bound.
_BOUND_TOLERANCE = 1e-4

_MARK_COLUMNS = ["mark", "other_mark"]
_VALID_VECTOR_CONDITION = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding``s have an exact cosine of at least ``threshold``.

    Returns one row per ``vec_id`` with its number of matches (``n_links``), the smallest id in its connected
    component (``component_id``), and whether that id is its own (``kept``). Identical vectors are compared once.
    A label with more than ``tile_rows`` rows is split into tiles by ``choose_tile_count``. Each tile pair emits only
    match counts and a spanning forest, so the work per label is quadratic but evenly distributed, and the output
    is not quadratic.

    Rows with a null label, or a vector that is null, empty, all zero or has a null or non-finite element, match
    nothing. Vectors of different lengths never match. Rows with a null id are dropped. For duplicate ids, the
    greatest valid (label, vector) is used. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError(
            f"the threshold must be a cosine and tile_rows positive, not {threshold} and {tile_rows}"
        )
    scratch = ScratchTables()
    rows = embeddings.selectExpr(
        "cast(vec_id AS long)", "label", "embedding AS vector"
    ).filter("vec_id IS NOT NULL")
    valid = (
        rows.filter(_VALID_VECTOR_CONDITION)
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "vector")).alias("point"))
    )
    # Identify duplicate vectors by a 128-bit hash so that later joins do not have to shuffle the vectors.
    valid = store(
        valid.selectExpr(
            "*", "xxhash64(0, point) AS mark", "xxhash64(1, point) AS other_mark"
        ),
        scratch,
    )
    dedup_aggs = [
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.any_value("point").alias("point"),
    ]
    deduplicated = store(valid.groupBy(_MARK_COLUMNS).agg(*dedup_aggs), scratch)

    points = deduplicated.selectExpr(
        "node", "copies", "point.*", "size(point.vector) AS width"
    )
    num_tiles = choose_tile_count(
        F.count("*"),
        F.col("width"),
        tile_rows,
        get_shuffle_partitions(embeddings.sparkSession),
    )
    tile_counts = points.groupBy("label", "width").agg(num_tiles.alias("tiles"))
    tiled = join_groups(points, tile_counts, ["label", "width"]).withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    )
    pairs = tile_pairs(tiled, ["label", "width"], F.col("tiles"))
    edges = store(
        map_groups(
            pairs, partial(_link_tiles, threshold), "node long, other long, links long"
        ),
        scratch,
    )
    roots = find_connected_components(edges)

    with_degrees = deduplicated.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    assignments = join_groups(
        valid, with_degrees.join(roots, "node", "left"), _MARK_COLUMNS
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(other, node) AS component_id",
    )
    assignments = store(assignments, scratch)
    scratch.keep_only(assignments)
    return (
        rows.select("vec_id")
        .distinct()
        .join(assignments, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def choose_tile_count(
    num_rows: Column, width: Column, tile_rows: int, partitions: int
) -> Column:
    """Return the number of tiles for a label, which is also each vector's replication factor in the shuffle.

    Tiles hold about ``tile_rows`` rows until there are two tile pairs per partition. Beyond that the tiles grow
    in size rather than number, as far as task memory allows.
    """
    parallelism_tiles = F.least(
        F.ceil(num_rows / tile_rows), F.lit(math.ceil(2 * math.sqrt(partitions)))
    )
    return F.greatest(
        parallelism_tiles,
        F.ceil(num_rows / _TILE_COMPONENTS * F.greatest(width, F.lit(_LEAST_WIDTH))),
    )


class QuantizedVectors(NamedTuple):
    """Full-precision vectors, their unit vectors as int8 ``codes`` times ``scales``, and the L2 quantisation errors."""

    vectors: np.ndarray
    squares: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> QuantizedVectors:
        """Return the vectors at the given indices."""
        return QuantizedVectors(*[values[indices] for values in self])


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Quantise finite, non-zero vectors to int8 with a per-vector scale."""
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors.astype(np.float64), -np.frexp(np.abs(vectors).max(1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
    scales = np.abs(unit_vectors).max(1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantizedVectors(
        vectors,
        squared_norms,
        codes,
        scales.astype(np.float32),
        errors.astype(np.float32),
    )


def cosine_upper_bounds(left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every (left, right) pair."""
    return _cosine_bounds(left, right, 1)


def cosine_lower_bounds(left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
    """Return a lower bound on the cosine similarity of every (left, right) pair."""
    return _cosine_bounds(left, right, -1)


def _cosine_bounds(
    left: QuantizedVectors, right: QuantizedVectors, sign: int
) -> np.ndarray:
    """Return the quantised dot products plus or minus their worst-case error, depending on ``sign``.

    By Cauchy-Schwarz, the dot product of unit vectors with quantisation errors ``e`` and ``f`` is within
    ``e + f + ef`` of the quantised one. The integer products use a float type that represents them exactly.
    """
    exact_dtype = (
        np.float32 if left.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
    )
    bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    bounds *= left.scales[:, None]
    bounds *= right.scales
    bounds += (
        sign
        * (left.errors * (1 + right.errors.max(initial=0)) + _BOUND_TOLERANCE)[:, None]
    )
    bounds += sign * right.errors
    return bounds


def _iter_candidate_pairs(
    left: QuantizedVectors, right: QuantizedVectors, threshold: float, same_tile: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left indices, right indices and a mask of pairs that may reach the threshold, each pair once."""
    for row_start in range(0, len(left.codes), _SLAB_ROWS):
        batch = left.take(slice(row_start, row_start + _SLAB_ROWS))
        for col_start in range(
            row_start if same_tile else 0, len(right.codes), _SLAB_COLUMNS
        ):
            candidates = (
                cosine_upper_bounds(
                    batch, right.take(slice(col_start, col_start + _SLAB_COLUMNS))
                )
                >= threshold
            )
            candidates = (
                np.triu(candidates, 1)
                if same_tile and col_start == row_start
                else candidates
            )
            rows = np.flatnonzero(candidates.any(1))
            columns = np.flatnonzero(candidates.any(0))
            if len(rows):
                yield rows + row_start, columns + col_start, candidates[rows].take(
                    columns, 1
                )


def _verify_candidate_pairs(
    left: QuantizedVectors,
    right: QuantizedVectors,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the matching ``candidates``, using full precision where the lower bound is inconclusive."""
    matches = candidates & (cosine_lower_bounds(left, right) >= threshold)
    rows, columns = np.nonzero(candidates & ~matches)
    batch_size = max(1, _RECHECK_COMPONENTS // left.codes.shape[1])
    for start in range(0, len(rows), batch_size):
        row_idx = rows[start : start + batch_size]
        col_idx = columns[start : start + batch_size]
        products = np.einsum("ij,ij->i", left.vectors[row_idx], right.vectors[col_idx])
        matches[row_idx, col_idx] = (
            products / np.sqrt(left.squares[row_idx] * right.squares[col_idx])
            >= threshold
        )
    return matches


def _link_tiles(threshold: float, pair: pa.Table) -> Columns:
    """Return the node id, local component root and match count of each vector that has matches in a tile pair."""
    low, high = split_tile_pair(pair)
    points = quantize(
        pair["vector"].combine_chunks().flatten().to_numpy().reshape(len(pair), -1)
    )
    nodes = pair["node"].to_numpy()
    copies = pair["copies"].to_numpy()
    roots = np.arange(len(pair))
    degrees = np.zeros(len(pair), np.int64)
    same_tile = np.array_equal(low, high)
    for rows, columns, candidates in _iter_candidate_pairs(
        points.take(low), points.take(high), threshold, same_tile
    ):
        left, right = low[rows], high[columns]
        matches = _verify_candidate_pairs(
            points.take(left), points.take(right), candidates, threshold
        )
        roots = union_adjacency_matrix(roots, left, right, matches)
        degrees[left] += np.einsum("ij,j->i", matches, copies[right])
        degrees[right] += np.einsum("ij,i->j", matches, copies[left])
    return [nodes[degrees > 0], nodes[roots[degrees > 0]], degrees[degrees > 0]]
