"""Additive model that predicts the scores two agents would give each other.

Each side's score is modeled as its global mean plus a proposer effect and an acceptor effect, which capture the
rater's bias and the rated agent's popularity. The effects are fitted by ridge regression using alternating least
squares, one side at a time. Unseen agents have an effect of zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.sql import columns
from pairloom.model import ACCEPTOR, PAIR_KEYS, PROPOSER, SIDES, on_side
from pairloom.operators.scores import get_latest_scores
from pairloom.plans.groups import join_groups, single_row_df
from pairloom.plans.scratch import materialize

SCORE_COLUMNS = [f"{side}_score" for side in SIDES]


@dataclass(frozen=True)
class ScoreModel:
    """Fitted model holding each side's score ``means`` and the ``effects`` on both scores per (side, agent_id)."""

    means: dict[str, float]
    effects: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, passes: int = 2, ridge: float = 1.0) -> ScoreModel:
        """Fit on non-null scores. ``ridge`` is the L2 penalty, a per-agent pseudocount of zero-effect ratings."""
        agg_exprs = [F.count(f"{side}_score").alias(f"{side}_count") for side in SIDES]
        agg_exprs += [F.avg(score).alias(score) for score in SCORE_COLUMNS]
        pair_stats_df = materialize(
            deduplicate_meetings(ratings).groupBy(*PAIR_KEYS).agg(*agg_exprs)
        )
        means = (
            pair_stats_df.select(
                *[
                    _regularized_mean(side, f"{side}_score").alias(side)
                    for side in SIDES
                ]
            )
            .first()
            .asDict()
        )

        baseline_df = estimates_df = _init_estimates(pair_stats_df, means)
        for _ in range(passes - 1):
            for side in (ACCEPTOR, PROPOSER):
                estimates_df = _apply_effects(
                    baseline_df, _fit_side_effects(estimates_df, side, ridge), side
                )
        acceptor_effects = materialize(_fit_side_effects(estimates_df, ACCEPTOR, ridge))
        proposer_effects = materialize(
            _fit_side_effects(
                _apply_effects(baseline_df, acceptor_effects, ACCEPTOR), PROPOSER, ridge
            )
        )
        return cls(means, proposer_effects.unionByName(acceptor_effects))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoreModel:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/means").first().asDict(),
            spark.read.parquet(f"{path}/effects"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.effects.write.parquet(f"{path}/effects")
        single_row_df(self.effects.sparkSession, **self.means).write.parquet(
            f"{path}/means"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``proposer_estimate`` and ``acceptor_estimate`` columns to a DataFrame of pairs."""
        estimates_df = _init_estimates(pairs, self.means)
        for side in SIDES:
            estimates_df = _apply_effects(estimates_df, self.effects, side)
        return estimates_df.select(
            *pairs.columns, *[f"{side}_estimate" for side in SIDES]
        )


def deduplicate_meetings(ratings: DataFrame) -> DataFrame:
    """Return the distinct combinations of rating ID, pair keys and scores."""
    return ratings.select("rating_id", *PAIR_KEYS, *SCORE_COLUMNS).distinct()


def errors(predictions_df: DataFrame, model: ScoreModel) -> DataFrame:
    """Return one row with each side's RMSE for the model and for a baseline that always predicts the mean."""
    metrics = []
    for side in SIDES:
        prediction_cols = {
            "error": F.col(f"{side}_estimate"),
            "baseline_error": F.lit(model.means[side]),
        }
        for name, prediction in prediction_cols.items():
            metrics.append(
                F.sqrt(F.avg((F.col(f"{side}_score") - prediction) ** 2)).alias(
                    f"{side}_{name}"
                )
            )
    return predictions_df.agg(*metrics)


def impute_scores(ratings: DataFrame) -> DataFrame:
    """Return each side's latest score per pair, imputing missing scores and flagging them in ``*_predicted``."""
    impute_exprs = {}
    for side in SIDES:
        impute_exprs[f"{side}_predicted"] = f"{side}_score IS NULL"
        impute_exprs[f"{side}_score"] = f"nvl(double({side}_score), {side}_estimate)"
    estimates_df = ScoreModel.fit(ratings).predict(get_latest_scores(ratings))
    return estimates_df.withColumns(columns(**impute_exprs)).select(
        *PAIR_KEYS, *impute_exprs
    )


def _init_estimates(pairs: DataFrame, means: dict[str, float]) -> DataFrame:
    return pairs.withColumns(
        {f"{side}_estimate": F.lit(mean) for side, mean in means.items()}
    )


def _apply_effects(pairs: DataFrame, effects: DataFrame, agent_side: str) -> DataFrame:
    """Add the effects of each pair's ``agent_side`` agent to both estimates."""
    side_effects_df = (
        effects.filter(on_side(agent_side))
        .drop("side")
        .withColumnRenamed("agent_id", f"{agent_side}_id")
    )
    update_exprs = {
        f"{side}_estimate": f"{side}_estimate + nvl({side}_effect, 0)" for side in SIDES
    }
    return (
        join_groups(pairs, side_effects_df, [f"{agent_side}_id"], "left")
        .withColumns(columns(**update_exprs))
        .select(*pairs.columns)
    )


def _fit_side_effects(
    estimates_df: DataFrame, agent_side: str, ridge: float
) -> DataFrame:
    """Fit the effects of one side's agents to the residuals of the current estimates."""
    effects = [
        _regularized_mean(side, f"{side}_score - {side}_estimate", ridge).alias(
            f"{side}_effect"
        )
        for side in SIDES
    ]
    return (
        estimates_df.groupBy(F.col(f"{agent_side}_id").alias("agent_id"))
        .agg(*effects)
        .withColumn("side", F.lit(agent_side))
    )


def _regularized_mean(side: str, value_sql: str, ridge: float = 0) -> Column:
    """Return the count-weighted mean, shrunk towards 0 by ``ridge`` and rounded to hide summation-order noise."""
    return F.expr(
        f"round(nvl(try_divide(sum({side}_count * ({value_sql})), sum({side}_count) + {ridge}D), 0), 6)"
    )
