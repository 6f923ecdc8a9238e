"""Connected components, and tiling for all-pairs comparison within large groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pairloom.llm.corpus import store
from pairloom.plans.groups import join_groups
from pairloom.plans.scratch import ScratchTables

LINK_SCHEMA = "node long, other long"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialised table mapping each non-root ``node`` to its component's minimum node, ``other``.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., *Connected
    Components in MapReduce and Beyond*, 2014). Neither step increases the edge count or collects adjacency lists.
    """
    scratch = ScratchTables()
    oriented = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = store(oriented.distinct(), scratch)
    while not _has_converged(edges):
        edges = store(_small_star(store(_large_star(edges), scratch)), scratch)
        scratch.keep_only(edges)
    return edges


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find and return the updated ``roots``, each node's component minimum."""
    roots = roots.copy()
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def union_adjacency_matrix(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Like ``union_edges``, but take the edges as a boolean adjacency matrix of ``left`` by ``right`` nodes.

    Each iteration follows one cross-component edge per node, so a dense matrix is never expanded to an edge list.
    """
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        rows, columns = unmerged.any(1), unmerged.any(0)
        roots = union_edges(roots, left[rows], right[unmerged.argmax(1)[rows]])
        roots = union_edges(roots, left[unmerged.argmax(0)[columns]], right[columns])
    return roots


def tile_pairs(df: DataFrame, keys: list[str], num_partners: Column) -> GroupedData:
    """Pair each row's ``tile`` with each of the first ``num_partners`` tiles, and group by ``keys`` and tile pair."""
    paired = df.withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
    pair_columns = {
        "low_tile": F.least("tile", "partner"),
        "high_tile": F.greatest("tile", "partner"),
    }
    return (
        paired.withColumns(pair_columns).drop("partner").groupBy(*keys, *pair_columns)
    )


def split_tile_pair(pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each tile in a ``tile_pairs`` group. They are equal for a tile paired with itself."""
    low, high = (
        np.flatnonzero(pc.equal(pair["tile"], pair[name]).to_numpy())
        for name in ("low_tile", "high_tile")
    )
    return low, high


def _min_neighbors(edges: DataFrame, key_name: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_name)).agg(
        F.min("other").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    joined = join_groups(edges, _min_neighbors(edges, "other"), ["other"], "left")
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_groups(edges, _min_neighbors(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. the larger endpoint of every edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").count() == 0
