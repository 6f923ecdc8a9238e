from __future__ import annotations

import random

import numpy as np
import pytest

from pairloom.llm import quality
from pairloom.llm.quality import QualityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, junk, prose
from tests.markets import create_df, in_order, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def rows():
    """Return (doc_id, text) rows in which every fourth document is low quality."""
    rng = random.Random(1)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(30, 300)))
        for doc_id in range(400)
    ]


def test_pairwise_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    num_features = len(quality.extract_text_features([b""])[0])
    feature_diffs = rng.normal(size=(40_000, num_features))
    true_weights = rng.normal(size=num_features) / 3
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    assert quality._fit_pairwise_logistic(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    ) == pytest.approx(true_weights, abs=0.05)


def test_model_trained_on_labeled_half_classifies_unlabeled_half(spark, rows):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    invalid_labels = [(None, 1), (201, None), (202, 7), (9999, 0)]
    model = QualityModel.from_labels(
        create_corpus_df(spark, rows),
        create_df(spark, labels * 2 + invalid_labels, LABELS_SCHEMA),
        max_examples=150,
    )
    assert collect_sorted_rows(model.corpus_scores(), "doc_id", "accepted") == [
        (doc_id, doc_id % 4 > 0) for doc_id in range(400)
    ]

    retrained_model = QualityModel.from_labels(
        create_corpus_df(spark, rows[::-1]),
        create_df(spark, labels, LABELS_SCHEMA),
        max_examples=150,
    )
    assert (retrained_model.weights, retrained_model.line) == (
        model.weights,
        model.line,
    )


@pytest.mark.parametrize("share", [0, 0.25, 0.6, 1])
def test_preference_model_ranks_documents_and_rejects_bottom_quantile(
    spark, rows, share
):
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 200, 4)] + [
        (1, 0),
        (None, 4),
        (5, 9999),
        (3, 3),
    ]
    preferences_df = create_df(spark, pairs, "winner_id long, loser_id long")
    scores_df = QualityModel.from_preferences(
        create_corpus_df(spark, rows), preferences_df, share
    ).corpus_scores()
    ranked_rows = collect_sorted_rows(scores_df, "score", "accepted", "doc_id")
    accepted_flags = [accepted for _, accepted, _ in ranked_rows]
    assert {doc_id % 4 for *_, doc_id in ranked_rows[:100]} == {0}
    assert accepted_flags == sorted(accepted_flags)
    assert accepted_flags.count(False) == pytest.approx(share * len(rows), abs=3)


def test_edge_case_row_scores_depend_only_on_text(spark, rows):
    long_text = prose(random.Random(2), 300_000)
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text], start=1000),
        (None, rows[1][1]),
        rows[1],
        rows[0],
    ]
    docs_df = create_corpus_df(spark, rows + edge_case_rows)
    model = QualityModel.from_labels(
        docs_df,
        create_df(
            spark,
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)],
            LABELS_SCHEMA,
        ),
    )
    scores = collect_sorted_rows(model.corpus_scores())
    assert [row[:1] for row in scores] == in_order(
        row[:1] for row in rows + edge_case_rows
    )
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.7) for _, score, accepted in scores
    )
    score_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert (
        score_by_id[1000] == score_by_id[1001] and score_by_id[None] == score_by_id[1]
    )

    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        row[:1] for row in scores if row[2]
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]], ids=["none", "one_kind"])
def test_accepts_all_documents_when_labels_are_empty_or_single_class(
    spark, rows, labels
):
    scores_df = QualityModel.from_labels(
        create_corpus_df(spark, rows[:9]), create_df(spark, labels, LABELS_SCHEMA)
    ).corpus_scores()
    assert collect_sorted_rows(scores_df, "accepted") == [(True,)] * 9
