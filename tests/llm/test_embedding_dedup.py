from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.llm.embedding_dedup import (
    cosine_upper_bounds,
    cosine_lower_bounds,
    find_near_duplicate_vectors,
    quantize,
    choose_tile_count,
)
from tests.llm.corpora import add_conflicting_columns
from tests.llm.literal import components
from tests.markets import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_quantized_dot_product_gives_upper_and_lower_cosine_bounds(width):
    rng = np.random.default_rng(width)
    gaussian = rng.normal(size=(200, width))
    heavy_tailed = rng.standard_cauchy(size=(200, width))
    for vectors, tolerance in ((gaussian, 0.05), (heavy_tailed, 0.5)):
        upper_gap = cosine_upper_bounds(
            quantize(vectors), quantize(vectors)
        ) - compute_cosine_similarities(vectors)
        assert 0 <= upper_gap.min() and upper_gap.max() < tolerance
        lower_gap = compute_cosine_similarities(vectors) - cosine_lower_bounds(
            quantize(vectors), quantize(vectors)
        )
        assert 0 <= lower_gap.min() and lower_gap.max() < tolerance


@pytest.mark.parametrize("tile_rows", [60, 4096])
def test_edges_match_brute_force_with_many_pairs_near_threshold(spark, tile_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=900)] + rng.normal(0, 0.3, (900, 16))
    vectors[::3] = vectors[0]
    labels = rng.integers(2, size=900)
    adjacency = (
        (compute_cosine_similarities(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = components(range(900), np.argwhere(np.triu(adjacency)).tolist())
    vectors_df = add_conflicting_columns(
        create_df(
            spark, zip(range(900), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
        )
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, tile_rows=tile_rows)
        )
        == expected
    )


def test_edges_are_counted_exactly_once_across_chunks_of_large_tiles(spark):
    vectors = np.random.default_rng(1).normal(size=(4500, 10))
    adjacency = np.triu(compute_cosine_similarities(vectors) >= 0.93, 1)
    roots = components(range(4500), np.argwhere(adjacency).tolist())
    degrees = adjacency.sum(0) + adjacency.sum(1)
    vectors_df = create_df(
        spark, zip(range(4500), vectors.tolist(), [0] * 4500), VECTORS_SCHEMA
    )
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        adjacency.sum() > 100
        and collect_sorted_rows(find_near_duplicate_vectors(vectors_df)) == expected
    )


def test_large_near_duplicate_cluster_has_exact_edge_counts(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[::3] = vectors[0] + rng.normal(size=(500, 32)) * rng.uniform(
        0, 0.5, (500, 1)
    )
    adjacency = np.triu(compute_cosine_similarities(vectors) >= 0.93, 1)
    roots = components(range(1500), np.argwhere(adjacency).tolist())
    degrees = adjacency.sum(0) + adjacency.sum(1)
    vectors_df = create_df(
        spark, zip(range(1500), vectors.tolist(), [0] * 1500), VECTORS_SCHEMA
    )
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        adjacency.sum() > 30_000
        and collect_sorted_rows(find_near_duplicate_vectors(vectors_df, tile_rows=600))
        == expected
    )


@pytest.mark.parametrize(
    "rows, width, tiles",
    [
        (1, 64, 1),
        (10_000, 64, 3),
        (200_000, 64, 8),
        (1_000_000, 2, 31),
        (100_000, 1024, 25),
    ],
)
def test_tile_size_grows_within_memory_limit_once_all_partitions_are_used(
    spark, rows, width, tiles
):
    assert (
        spark.range(1)
        .select(choose_tile_count(F.lit(rows), F.lit(width), 4096, partitions=16))
        .first()[0]
        == tiles
    )


def test_invalid_or_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0], 1),
        (33, [1.0, 0.0], 2),
    ]
    similar_rows = [
        (1, [1e300, 0.0], 1),
        (2, [5e-324, 0.0], 1),
        (3, [1.0, -0.0], 1),
        (3, [1.0, 0.0], 1),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            create_df(
                spark,
                [*similar_rows, *unmatched_rows, (None, [1.0, 0.0], 1)],
                VECTORS_SCHEMA,
            )
        )
    )
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)] + [
        (vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows
    ]


def test_threshold_is_applied_in_double_precision(spark):
    rows = [(label * 2, [1.0, 0.0], label) for label in (0, 1)]
    rows += [
        (label * 2 + 1, [cosine, math.sqrt(1 - cosine * cosine)], label)
        for label, cosine in enumerate([0.93 + 1e-12, 0.93 - 1e-12])
    ]
    result_df = find_near_duplicate_vectors(create_df(spark, rows, VECTORS_SCHEMA))
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        *enumerate([1, 1, 0, 0])
    ]
