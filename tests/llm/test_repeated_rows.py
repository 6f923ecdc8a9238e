"""Data skew tests where duplicates of a single row (same ID and text) dominate the corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairloom.llm import exchange, minhash
from pairloom.llm.corpus import select_id_and_text
from pairloom.llm.language_model import LanguageModel
from pairloom.llm.substring_dedup import remove_repeated_passages
from pairloom.plans.settings import overridden, parallelism
from tests.llm.corpora import create_corpus_df, edited, prose
from tests.markets import in_order, collect_sorted_rows

NUM_DUPLICATES = 600


@pytest.fixture
def rows():
    rng = random.Random(0)
    duplicate_text = prose(rng, 150)
    unique_rows = [(doc_id, prose(rng, 30)) for doc_id in range(10, 200)]
    return (
        [(7, duplicate_text)] * NUM_DUPLICATES
        + [(3, edited(rng, duplicate_text, 1)), (8, duplicate_text), *unique_rows]
        + [(None, None)] * 3
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", ["", "some words " * 100])
def test_block_partitioning_collapses_duplicate_rows(spark, monkeypatch, text):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 100_000)
    docs_df = spark.range(30_000).select(
        F.expr("IF(id < 29000, -1, id) AS doc_id"), F.lit(text).alias("text")
    )
    blocks, corpus_size = exchange.partition_into_blocks(docs_df)
    row_counts, copy_counts = zip(
        *collect_sorted_rows(blocks.agg(F.count("*"), F.sum("copies")).drop("block"))
    )
    assert corpus_size == (30_000, 30_000 * len(text))
    assert (sum(row_counts), sum(copy_counts)) == (1001, 30_000)


def test_collapsing_duplicates_preserves_shingle_weights(spark, monkeypatch, rows):
    docs_df = select_id_and_text(create_corpus_df(spark, rows)).dropna()
    uncollapsed_sketches = collect_sorted_rows(
        minhash._compute_sketches(docs_df, minhash.MinHashConfig()),
        "doc_id",
        "digest",
        "weight",
    )
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 100_000)
    collapsed_sketches = collect_sorted_rows(
        minhash._compute_sketches(docs_df, minhash.MinHashConfig()),
        "doc_id",
        "digest",
        "weight",
    )
    assert len(
        uncollapsed_sketches
    ) == NUM_DUPLICATES + 2 and collapsed_sketches == in_order(
        set(uncollapsed_sketches)
    )


def test_collapsed_duplicates_each_get_a_score(spark, monkeypatch, rows):
    docs_df = create_corpus_df(spark, rows)
    model = LanguageModel.train(docs_df)
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 100_000)
    scores = collect_sorted_rows(model.score(docs_df, max_broadcast_bytes=0))
    assert len(scores) == len(rows) and scores == collect_sorted_rows(
        model.score(docs_df)
    )


def test_duplicates_of_retained_id_are_dropped_before_shuffle(spark, rows):
    deduplicated_df = minhash.drop_near_duplicates(create_corpus_df(spark, rows))
    assert [row.doc_id for row in sorted(deduplicated_df.collect())] == [
        3,
        *range(10, 200),
    ]
    downstream_plan, upstream_plan = (
        get_executed_plan(deduplicated_df)
        .split("== Initial Plan ==")[1]
        .split("row_number(), 1, Partial")
    )
    assert (
        "Join" in downstream_plan
        and "Exchange hashpartitioning" not in upstream_plan.split("Scan")[0]
    )


def test_substring_dedup_splits_skewed_partition_across_tasks(spark, rows):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    with overridden(spark, skew_join_conf), parallelism(spark, 12):
        deduplicated_df = remove_repeated_passages(
            create_corpus_df(spark, rows + rows[:NUM_DUPLICATES] * 5)
        )
        removed_counts = [
            (row.doc_id, row.n_removed)
            for row in deduplicated_df.collect()
            if row.n_removed
        ]
    assert sorted(removed_counts) == [(7, 149)] * 6 * NUM_DUPLICATES + [(8, 150)]
    assert "skew=true" in get_executed_plan(deduplicated_df)
