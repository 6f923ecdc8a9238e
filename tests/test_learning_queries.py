"""Tests for the ML queries: output structure on every dataset, and accuracy on held-out sample data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice
from statistics import correlation, fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from pairloom.learning.score_model import ScoreModel
from pairloom.queries import learning, shared_sql
from tests import brute_force
from tests.markets import collect_sorted_rows


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def test_learn_pair_scores(spark, tables, sample, tmp_path):
    predictions_df = learning.learn_pair_scores(
        spark, tables.folder, out=f"{tmp_path}/out"
    )
    rows = collect_sorted_rows(predictions_df)
    ratings = sorted(
        tables.rows("SELECT DISTINCT * EXCLUDE (rated_at) FROM pair_ratings")
    )
    held_out = [rating for rating in ratings if rating[0] % 5 == 0]
    assert [row[:3] for row in rows] == [rating[:3] for rating in held_out]
    assert all(math.isfinite(prediction) for row in rows for prediction in row[3:])

    reloaded_predictions_df = ScoreModel.load(spark, f"{tmp_path}/out/model").predict(
        predictions_df.select(*predictions_df.columns[:3])
    )
    assert collect_sorted_rows(reloaded_predictions_df) == rows
    if tables is not sample:
        return
    report = spark.read.parquet(f"{tmp_path}/out/report").first()
    for side, score_idx in (("proposer", 3), ("acceptor", 4)):
        train_mean = fmean(
            rating[score_idx]
            for rating in ratings
            if rating[0] % 5 and rating[score_idx] is not None
        )
        scores_and_predictions = [
            (rating[score_idx], row[score_idx])
            for rating, row in zip(held_out, rows)
            if rating[score_idx] is not None
        ]
        rmse = root_mean_square(
            score - prediction for score, prediction in scores_and_predictions
        )
        assert rmse <= 0.8 * root_mean_square(
            score - train_mean for score, _ in scores_and_predictions
        )
        assert report[f"{side}_error"] == pytest.approx(rmse)


def test_match_on_learned_scores(spark, tables, sample):
    rows = learning.match_on_learned_scores(spark, tables.folder).collect()
    pairs = [(row.proposer_id, row.acceptor_id) for row in rows]
    assert sorted(pairs) == sorted(
        tables.rows("SELECT DISTINCT proposer_id, acceptor_id FROM pair_ratings")
    )
    market = {
        pair: (-row.proposer_score, -row.acceptor_score)
        for pair, row in zip(pairs, rows)
    }
    assert brute_force.is_stable(
        market, [pair for pair, row in zip(pairs, rows) if row.matched]
    )

    observed_scores = {}
    received_scores = defaultdict(list)
    for side, agent, candidate, score, _ in tables.rows(
        shared_sql.LATEST_SCORES_CTE, "FROM scores"
    ):
        observed_scores[side, agent, candidate] = score
        received_scores[side, candidate].append(score)
    for side, other_side in (("proposer", "acceptor"), ("acceptor", "proposer")):
        predictions_and_means = []
        for row in rows:
            score = row[f"{side}_score"]
            key = (side, row[f"{side}_id"], row[f"{other_side}_id"])
            assert math.isfinite(score) and score == observed_scores.get(key, score)
            assert row[f"{side}_predicted"] == (key not in observed_scores)
            if key not in observed_scores and received_scores[side, key[2]]:
                predictions_and_means.append(
                    (score, fmean(received_scores[side, key[2]]))
                )
        assert tables is not sample or correlation(*zip(*predictions_and_means)) >= 0.3


def test_learn_acceptor_appeal(spark, tables, sample, tmp_path):
    rows = collect_sorted_rows(
        learning.learn_acceptor_appeal(spark, tables.folder, out=f"{tmp_path}/out")
    )
    pref_lists = tables.proposer_lists()
    train_counts = Counter()
    for proposer, ranks in pref_lists.items():
        train_counts.update(dict.fromkeys(ranks, int(proposer % 5 != 0)))
    assert [row[:2] for row in rows] == sorted(train_counts.items())
    appeal = {acceptor: value for acceptor, _, value in rows}
    assert all(map(math.isfinite, appeal.values()))

    pairwise_accuracies = []
    for proposer, ranks in pref_lists.items():
        if proposer % 5 == 0 and len(set(ranks.values())) > 1:
            rank_values = np.array(list(ranks.values()))
            appeal_values = np.array([appeal[acceptor] for acceptor in ranks])
            pairwise_accuracies.append(
                (
                    np.sign(appeal_values[:, None] - appeal_values)[
                        rank_values[:, None] < rank_values
                    ].mean()
                    + 1
                )
                / 2
            )
    report_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/report"))
    assert report_rows == [
        (
            len(pairwise_accuracies),
            pytest.approx(fmean(pairwise_accuracies)) if pairwise_accuracies else None,
        )
    ]
    assert tables is not sample or fmean(pairwise_accuracies) >= 0.63


def test_recommend_candidates(spark, tables, sample, tmp_path):
    train_lists, held_out = defaultdict(set), set()
    for proposer, ranks in tables.proposer_lists().items():
        for acceptor in ranks:
            if str(proposer)[-1] == str(acceptor)[-1]:
                held_out.add((proposer, acceptor))
            else:
                train_lists[proposer].add(acceptor)
    acceptor_counts = Counter(
        acceptor for candidates in train_lists.values() for acceptor in candidates
    )

    rows = collect_sorted_rows(
        learning.recommend_candidates(spark, tables.folder, out=f"{tmp_path}/out")
    )
    expected_counts = {
        proposer: min(10, len(acceptor_counts) - len(candidates))
        for proposer, candidates in sorted(train_lists.items())
    }
    assert [row[:2] for row in rows] == [
        (agent, position + 1)
        for agent in expected_counts
        for position in range(expected_counts[agent])
    ]
    recommendations = {(proposer, acceptor) for proposer, _, acceptor in rows}
    assert len(recommendations) == len(rows)
    assert all(
        acceptor in acceptor_counts and acceptor not in train_lists[proposer]
        for proposer, acceptor in recommendations
    )
    report_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/report"))
    assert report_rows == [
        (
            len(held_out),
            (
                pytest.approx(len(recommendations & held_out) / len(held_out))
                if held_out
                else None
            ),
        )
    ]

    popularity_ranking = sorted(
        acceptor_counts, key=lambda acceptor: (-acceptor_counts[acceptor], acceptor)
    )
    popularity_baseline = {
        (p, a)
        for p, candidates in train_lists.items()
        for a in islice((a for a in popularity_ranking if a not in candidates), 10)
    }
    assert tables is not sample or len(recommendations & held_out) >= 1.3 * len(
        popularity_baseline & held_out
    )


@pytest.mark.parametrize(
    "name, table, altered",
    [
        (
            "learn_pair_scores",
            "pair_ratings",
            """SELECT * REPLACE (if(rating_id % 5 = 0, 77, proposer_score) AS proposer_score,
                                 if(rating_id % 5 = 0, NULL, acceptor_score) AS acceptor_score) FROM pair_ratings""",
        ),
        (
            "learn_acceptor_appeal",
            "proposer_prefs",
            "SELECT * REPLACE (if(proposer_id % 5 = 0, ~pref_rank, pref_rank) AS pref_rank) FROM proposer_prefs",
        ),
        (
            "recommend_candidates",
            "proposer_prefs",
            """FROM proposer_prefs WHERE abs(proposer_id % 10) != abs(acceptor_id % 10)
               UNION ALL SELECT proposer_id, 1000 + abs(proposer_id % 10), 1 FROM proposer_prefs""",
        ),
    ],
    ids=["scores", "appeal", "suggestions"],
)
def test_held_out_data_does_not_leak_into_training(
    spark, odd, tmp_path, name, table, altered
):
    pq.write_table(odd.table(altered), f"{tmp_path}/{table}.parquet")
    expected, actual = (
        collect_sorted_rows(getattr(learning, name)(spark, folder))
        for folder in (odd.folder, str(tmp_path))
    )
    assert actual == [pytest.approx(row) for row in expected] != []
