"""Queries that train models on past meetings and preference lists. Holdout metrics go to a ``report`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.learning import appeal, score_model, suggestions
from pairloom.model import PAIR_KEYS, PROPOSER, is_entry
from pairloom.operators.scores import scores_to_edges
from pairloom.plans.folders import resolve_output_dir
from pairloom.plans.scratch import materialize
from pairloom.solvers.shortlists import optimal_matching
from pairloom.sources.tables import load, load_side, save

log = logging.getLogger(__name__)

# Meetings and lists whose ID is a multiple of this value are held out from training.
HOLD_OUT_EVERY = 5


def learn_pair_scores(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Predict both sides' scores for the held-out meetings. The ``model`` is saved for scoring other pairs."""
    out = resolve_output_dir(spark, out, "score-model")
    ratings = load(spark, tables, "pair_ratings")
    is_holdout = F.col("rating_id") % HOLD_OUT_EVERY == 0
    model = score_model.ScoreModel.fit(ratings.filter(~is_holdout))
    model.save(f"{out}/model")
    predictions = materialize(
        model.predict(score_model.deduplicate_meetings(ratings.filter(is_holdout)))
    )
    _save_metrics_report(score_model.errors(predictions, model), out)
    return predictions.drop(*score_model.SCORE_COLUMNS)


def match_on_learned_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing scores, match on them, and return every pair that met with its scores and a ``matched`` flag."""
    imputed_scores = materialize(
        score_model.impute_scores(load(spark, tables, "pair_ratings"))
    )
    matched_pairs = optimal_matching(
        scores_to_edges(imputed_scores.select(*PAIR_KEYS, *score_model.SCORE_COLUMNS))
    )
    flagged_pairs = imputed_scores.join(
        matched_pairs.selectExpr(*PAIR_KEYS, "true AS matched"), PAIR_KEYS, "left"
    ).fillna({"matched": False})
    return flagged_pairs.select(
        *PAIR_KEYS,
        "proposer_predicted",
        "acceptor_predicted",
        *score_model.SCORE_COLUMNS,
        "matched",
    )


def learn_acceptor_appeal(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each listed acceptor's learned ``appeal``, defaulting to a neutral 0 if it is only in held-out lists."""
    out = resolve_output_dir(spark, out, "appeal")
    prefs = load_side(spark, tables, PROPOSER)
    is_holdout = F.col("agent_id") % HOLD_OUT_EVERY == 0
    appeal_scores = save(appeal.learn_appeal(prefs.filter(~is_holdout)), f"{out}/model")
    _save_metrics_report(appeal.agreement(prefs.filter(is_holdout), appeal_scores), out)
    listed_acceptors = prefs.filter(is_entry()).select("candidate_id").distinct()
    return (
        listed_acceptors.join(appeal_scores, "candidate_id", "left")
        .fillna(0)
        .toDF("acceptor_id", "training_entries", "appeal")
    )


def recommend_candidates(
    spark: SparkSession, tables: str, places: int = 10, out: str | None = None
) -> DataFrame:
    """Recommend new acceptors to each proposer. Entries whose two IDs end in the same digit form the holdout set."""
    out = resolve_output_dir(spark, out, "suggestions")
    prefs = load_side(spark, tables, PROPOSER)
    is_holdout = F.expr("abs(agent_id % 10) = abs(candidate_id % 10)")
    recommendations = save(
        suggestions.suggest(prefs.filter(~is_holdout), places), f"{out}/suggestions"
    )
    _save_metrics_report(
        suggestions.evaluate_recall(recommendations, prefs.filter(is_holdout)), out
    )
    return recommendations.toDF("proposer_id", "place", "acceptor_id")


def _save_metrics_report(metrics: DataFrame, out: str) -> None:
    log.info("on held-out data: %s", save(metrics, f"{out}/report").first().asDict())
