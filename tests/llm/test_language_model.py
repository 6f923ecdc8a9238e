from __future__ import annotations

import random

import numpy as np
import pytest

from pairloom.llm.bloom import build_filter, probe_levels
from pairloom.llm.language_model import LanguageModel
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, prose
from tests.llm.literal import compute_language_scores
from tests.markets import in_order, collect_sorted_rows


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(1.7, 50_000), 2**50)
    bloom_filter = build_filter(keys, counts, bits_per_entry=12)
    level_errors = probe_levels([bloom_filter], keys, [0, 50_000]) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert (probe_levels([bloom_filter], absent_keys, [0, 50_000]) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_with_and_without_broadcast(spark, order):
    rng = random.Random(order)
    training_texts = [prose(rng, 200) for _ in range(40)] + EDGE_CASE_TEXTS * 2
    rows = [
        *enumerate(
            training_texts[:3] + EDGE_CASE_TEXTS + [prose(rng, 20_000), "unseen words"]
        ),
        (None, "The of"),
        (3, None),
    ]
    # Oversize the Bloom filter so that false positives are negligible.
    model = LanguageModel.train(
        create_corpus_df(spark, [(None, text) for text in training_texts]),
        order,
        bits_per_entry=4000,
    )
    expected = in_order(compute_language_scores(training_texts, rows, order))
    broadcast_scores = collect_sorted_rows(model.score(create_corpus_df(spark, rows)))
    assert broadcast_scores == [
        (*row[:3], *map(pytest.approx, row[3:], [1e-9, 1e-4])) for row in expected
    ]
    assert (
        collect_sorted_rows(
            model.score(create_corpus_df(spark, rows), max_broadcast_bytes=0)
        )
        == broadcast_scores
    )


def test_word_order_affects_unseen_text_score_and_model_size_grows_with_corpus(spark):
    rng = random.Random(0)

    def generate_phrases(count):
        return " ".join(
            f"first{phrase_id} second{phrase_id}"
            for phrase_id in rng.choices(range(30), k=count)
        )

    small_model = LanguageModel.train(
        create_corpus_df(
            spark, [(doc_id, generate_phrases(300)) for doc_id in range(30)]
        )
    )
    fluent_text = generate_phrases(100)
    shuffled_text = " ".join(rng.sample(fluent_text.split(), 200))
    (_, base_score, fluent_score), (_, shuffled_base_score, shuffled_score) = (
        collect_sorted_rows(
            small_model.score(
                create_corpus_df(spark, [(1, fluent_text), (2, shuffled_text)])
            ),
            "doc_id",
            "base_score",
            "score",
        )
    )
    assert (
        shuffled_score < base_score < fluent_score
        and shuffled_base_score == pytest.approx(base_score)
    )
    assert (small_model.tokens, small_model.vocabulary) == (30 * 601, 61)
    assert (
        LanguageModel.train(
            create_corpus_df(spark, [(doc_id, prose(rng, 600)) for doc_id in range(30)])
        ).size
        > 5 * small_model.size
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 0])
def test_model_trained_on_empty_corpus_returns_zero_scores(spark, max_broadcast_bytes):
    model = LanguageModel.train(create_corpus_df(spark, []))
    scores_df = model.score(
        create_corpus_df(spark, [(1, "a b")]), max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0, 0)]
