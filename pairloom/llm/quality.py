"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A text's *strength* is a weighted sum of its features, and the probability that it is preferred to another is the
logistic function of the difference in strength. Preferences only rank documents, so the acceptance threshold
is calibrated afterwards as a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import uniform
from pairloom.llm.batches import as_bytes, lengths_to_offsets, chunk_slices, find_sorted
from pairloom.llm.corpus import select_id_and_text, store
from pairloom.llm.stop_words import STOP_WORDS
from pairloom.llm.words import make_lowercase_table, split_words
from pairloom.plans.scratch import ScratchTables

# The score of a text whose strength is exactly at the acceptance threshold.
QUALITY_THRESHOLD = 0.7

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
]
_NUM_FEATURES = 2 * (len(_CHARACTER_CLASSES) + 5) + 2

_COMPARISONS_PER_EXAMPLE = 8
_RIDGE_PENALTY = 1.0
# Strengths are clipped and binned, which bounds the size of the histogram used to compute the quantile.
_MAX_STRENGTH = 100.0
_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Fitted ``weights``, the strength threshold ``line``, and the materialized ``features`` of the training corpus."""

    weights: tuple[float, ...]
    line: float
    features: DataFrame

    @staticmethod
    def from_preferences(
        docs: DataFrame,
        preferences: DataFrame,
        reject_share: float,
        max_pairs: int = 100_000,
    ) -> QualityModel:
        """Train on (``winner_id``, ``loser_id``) pairs and reject the lowest-scoring ``reject_share`` of the corpus.

        Training uses the ``max_pairs`` pairs with the lowest hashes. Pairs are deduplicated, and those with an id
        missing from the corpus are dropped. Texts of equal strength fall on the same side of the threshold.
        """
        features = _materialize_features(docs)
        pairs = preferences.select("winner_id", "loser_id").distinct()
        for side in ("winner", "loser"):
            pairs = pairs.join(
                features.distinct().toDF(f"{side}_id", side), f"{side}_id"
            )
        sample = _sample_by_hash(pairs, max_pairs)
        weights = _fit_pairwise_logistic(
            _to_feature_matrix(sample["winner"]) - _to_feature_matrix(sample["loser"])
        )
        return _calibrate_threshold(
            weights, features, _constant_rejection_rate(reject_share)
        )

    @staticmethod
    def from_labels(
        docs: DataFrame,
        labels: DataFrame,
        reject_share: float | None = None,
        max_examples: int = 20_000,
    ) -> QualityModel:
        """Train on ``doc_id`` and binary ``quality`` labels, treating label 1 as preferred to label 0.

        Training uses the ``max_examples`` labelled documents with the lowest hashes, each paired with a few from the
        opposite class. ``reject_share`` defaults to the estimated fraction of the whole corpus in class 0.
        Null and non-binary labels are ignored, and repeated ones are deduplicated. If either class is missing, no
        model can be fitted and all texts get the same passing score.
        """
        features = _materialize_features(docs)
        labelled = features.join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)"), "doc_id"
        ).distinct()
        sample = _sample_by_hash(labelled, max_examples)
        examples = _to_feature_matrix(sample["features"])
        is_positive = sample["quality"].to_numpy() == 1
        if is_positive.all() or not is_positive.any():
            return _calibrate_threshold(
                np.zeros(_NUM_FEATURES), features, _constant_rejection_rate(0.0)
            )
        rng = np.random.default_rng(0)
        num_pairs = _COMPARISONS_PER_EXAMPLE * len(examples)
        winners, losers = (
            rng.permutation(np.resize(np.flatnonzero(mask), num_pairs))
            for mask in (is_positive, ~is_positive)
        )
        weights = _fit_pairwise_logistic(examples[winners] - examples[losers])
        boundary = _find_decision_boundary(examples @ weights, is_positive)
        rejection_prob_fn = (
            _constant_rejection_rate(reject_share)
            if reject_share is not None
            else lambda strengths: _sigmoid(boundary - strengths)
        )
        return _calibrate_threshold(weights, features, rejection_prob_fn)

    def corpus_scores(self) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and an ``accepted`` flag for each row of the training corpus.

        The score depends only on the text, and null text is scored as empty. Null and duplicate ids are scored too.
        """
        scored = self.features.select(
            "doc_id", self._score(F.col("features")).alias("score")
        )
        return scored.withColumn("accepted", F.col("score") >= QUALITY_THRESHOLD)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter any corpus to the rows that meet the quality threshold, keeping all columns and without a shuffle."""
        return docs.filter(
            self._score(_features_column(F.col("text").cast("string")))
            >= QUALITY_THRESHOLD
        )

    def _score(self, features: Column) -> Column:
        log_odds = (
            _predict_strength(features, self.weights)
            - self.line
            + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        )
        return 1 / (1 + F.exp(-log_odds))


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: character and word ratios, their square roots, and two log lengths."""
    byte_lengths = np.maximum([len(text) for text in texts], 1)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    words = split_words(texts, make_lowercase_table())
    unique_words, frequencies = words.distinct()
    trigrams = words.ngrams(3)
    repeats_previous = words.keys == np.roll(words.keys, 1)
    repeats_previous[words.bounds[:-1][words.lengths > 0]] = False
    stop_words = np.sort(split_words([" ".join(STOP_WORDS).encode()]).keys)
    counts = [
        words.lengths - unique_words.lengths,
        trigrams.lengths - trigrams.distinct()[0].lengths,
        words.per_text(repeats_previous),
        unique_words.per_text(frequencies - 1, np.maximum),
        unique_words.per_text(
            frequencies * find_sorted(stop_words, unique_words.keys)[0]
        ),
    ]
    word_counts = np.maximum(words.lengths, 1)
    ratios = [
        byte_counts[:, list(char_class.encode())].sum(1) / byte_lengths
        for char_class in _CHARACTER_CLASSES
    ]
    ratios += [count / word_counts for count in counts]
    return np.column_stack(
        [
            *ratios,
            *np.sqrt(ratios),
            np.log(word_counts),
            np.log(byte_lengths / word_counts),
        ]
    )


def _features_column(text: Column) -> Column:
    def compute_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                extract_text_features(as_bytes(texts[chunk_slice])).ravel()
                for chunk_slice in chunk_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_FEATURES, values.astype(np.float32)
        )

    return F.arrow_udf(compute_features, "array<float>")(text)


def _materialize_features(docs: DataFrame) -> DataFrame:
    return store(
        select_id_and_text(docs).select(
            "doc_id", _features_column(F.col("text")).alias("features")
        ),
        ScratchTables(),
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows, independent of row order. A prefilter limits the sort to about twice as many."""
    sample_key = uniform(F.lit(0), "sample", *df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, _NUM_FEATURES)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_pairwise_logistic(differences: np.ndarray) -> np.ndarray:
    """Fit a ridge-penalized logistic regression on winner-minus-loser feature differences using Newton's method."""
    scales = np.maximum(
        np.sqrt(np.square(differences).sum(0) / max(len(differences), 1)), 1e-3
    )
    differences, weights = differences / scales, np.zeros(_NUM_FEATURES)

    def loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ trial_weights)).sum()
            + _RIDGE_PENALTY * trial_weights @ trial_weights / 2
        )

    for _ in range(50):
        residuals = _sigmoid(-(differences @ weights))
        hessian = (
            differences.T * (residuals * (1 - residuals))
        ) @ differences + _RIDGE_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(
            hessian, differences.T @ residuals - _RIDGE_PENALTY * weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    return weights / scales


def _find_decision_boundary(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Find the maximum-likelihood strength boundary between negative and positive examples by bisection."""
    low, high = -_MAX_STRENGTH, _MAX_STRENGTH
    while high - low > _BIN_WIDTH:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _sigmoid(strengths - middle).sum() > is_positive.sum()
            else (low, middle)
        )
    return low


def _constant_rejection_rate(rate: float) -> Callable[[np.ndarray], float]:
    if not 0 <= rate <= 1:
        raise ValueError(f"reject_share must lie between 0 and 1, not {rate}")
    return lambda strengths: rate


def _predict_strength(features: Column, weights: tuple[float, ...]) -> Column:
    terms = F.zip_with(
        features, F.lit(list(weights)), lambda feature, weight: feature * weight
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.greatest(F.least(total, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH))


def _calibrate_threshold(
    fitted_weights: np.ndarray, features: DataFrame, rejection_prob_fn: Callable
) -> QualityModel:
    """Set the threshold at the strength quantile given by the mean rejection probability, midway between two bins."""
    weights = tuple(fitted_weights.tolist())
    binned = features.groupBy(
        F.round(_predict_strength(F.col("features"), weights) / _BIN_WIDTH).alias("bin")
    ).count()
    histogram = binned.toArrow().sort_by("bin")
    if not len(histogram):
        return QualityModel(weights, -1.0, features)
    strengths = histogram["bin"].to_numpy() * _BIN_WIDTH
    counts = histogram["count"].to_numpy()
    thresholds = np.concatenate(
        [strengths[:1] - 1, (strengths[1:] + strengths[:-1]) / 2, strengths[-1:] + 1]
    )
    errors = np.abs(
        lengths_to_offsets(counts) - (counts * rejection_prob_fn(strengths)).sum()
    )
    return QualityModel(weights, float(thresholds[errors.argmin()]), features)
