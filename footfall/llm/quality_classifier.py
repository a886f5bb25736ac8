"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and web text without negative labels.

It minimises the non-negative unbiased risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The required class prior (the fraction of good documents) comes from the best-bin estimator of
Garg et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach" (2021).

A document's *profile* is its combination of buckets across a few signals. There are at most 57,600 profiles, so
one aggregation yields the counts needed to compute the exact risk over the whole corpus, without sampling.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import prediction_report, read_corpus, read_training_labels
from footfall.llm.logistic import fit_logistic, sigmoid
from footfall.llm.text_statistics import compute_text_statistics

QUALITY_THRESHOLD = 0.5

# Each signal is a ratio of two statistics: (numerator, denominator, bucket thresholds).
SIGNALS = (
    ("word_chars", "n_words", (3, 8, 15)),
    ("n_symbols", "word_chars", (0.005, 0.02, 0.06, 0.2)),
    ("n_capitals", "word_chars", (0.1, 0.25, 0.5)),
    ("n_digits", "word_chars", (0.1, 0.3)),
    ("n_punctuation", "n_words", (0.02, 0.5, 1.2)),
    ("n_dup_lines", "n_lines", (0.1, 0.4)),
    ("n_repeat_words", "n_words", (0.05, 0.2, 0.5, 0.8)),
    ("n_echo_words", "n_words", (0.05, 0.2, 0.4)),
)
_FEATURE_THRESHOLDS = [
    (count, total, threshold)
    for count, total, thresholds in SIGNALS
    for threshold in thresholds
]
# Failure probability of the confidence bound used to estimate the class prior.
_PRIOR_RISK = 0.1


def _threshold_features() -> list[Column]:
    """Build one binary feature per signal threshold, set to 1 if the document exceeds it."""
    return [
        (F.col(count) > threshold * F.col(total)).cast("long")
        for count, total, threshold in _FEATURE_THRESHOLDS
    ]


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one log-odds weight per threshold feature, a ``bias`` and the class ``prior``."""

    weights: list[float]
    bias: float
    prior: float


def _profile_counts(
    stats_df: DataFrame, trusted_df: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each observed profile's features (with an intercept) and its trusted and total counts in two folds."""
    profile = sum(
        F.shiftleft(feature, bit) for bit, feature in enumerate(_threshold_features())
    )
    profiles_df = stats_df.filter("n_words > 0").select(
        "doc_id", profile.alias("profile")
    )
    positives_df = profiles_df.join(trusted_df.select("doc_id"), "doc_id", "left_semi")
    combined_df = positives_df.withColumn("trusted", F.lit(True)).unionByName(
        profiles_df.withColumn("trusted", F.lit(False))
    )
    fold = F.pmod(F.xxhash64("doc_id"), 2)
    count_exprs = [
        F.count_if((F.col("trusted") == is_trusted) & (fold == i))
        for is_trusted in (True, False)
        for i in (0, 1)
    ]
    table = (
        combined_df.groupBy("profile").agg(*count_exprs).toArrow().sort_by("profile")
    )
    profiles, *counts = (column.to_numpy() for column in table.columns)
    features = np.column_stack(
        [
            (profiles[:, None] >> np.arange(len(_FEATURE_THRESHOLDS))) & 1,
            np.ones(len(profiles)),
        ]
    )
    return features, np.array(counts[:2]), np.array(counts[2:])


def estimate_prior(
    features: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled set. Return 0.5 if either fold has no positives.

    One fold ranks the profiles by how typical they are of positives. The top profiles are almost purely positive,
    so the prior is the ratio of the unlabelled and positive fractions that they cover in the other fold.
    """
    if not positive.sum(1).all():
        return 0.5
    estimates = []
    for train_fold, test_fold in ((0, 1), (1, 0)):
        sample_weights = (
            unlabelled[train_fold]
            * positive[train_fold].sum()
            / unlabelled[train_fold].sum()
            + positive[train_fold]
        )
        weights = fit_logistic(
            features,
            positive[train_fold] / np.maximum(sample_weights, 1e-12),
            sample_weights,
            ridge=1.0,
        )
        ranking = np.argsort(-features @ weights, kind="stable")
        test_counts = positive[test_fold][ranking], unlabelled[test_fold][ranking]
        positive_cdf, unlabelled_cdf = (
            np.maximum(counts.cumsum() / counts.sum(), 1e-12) for counts in test_counts
        )
        uncertainty = sum(
            np.sqrt(np.log(4 / _PRIOR_RISK) / (2 * counts.sum()))
            for counts in test_counts
        )
        best_bin = np.argmin((unlabelled_cdf + uncertainty) / positive_cdf)
        estimates.append(unlabelled_cdf[best_bin] / positive_cdf[best_bin])
    return float(np.clip(np.mean(estimates), 0.01, 0.99))


def minimise_non_negative_risk(
    features: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 2000,
) -> np.ndarray:
    """Fit weights that minimise ``prior * R_pos(positive) + max(0, R_neg(unlabelled) - prior * R_neg(positive))``.

    ``R_pos`` and ``R_neg`` are the mean sigmoid loss with the rows labelled positive or negative. The second term
    estimates the loss on negatives. If that estimate is below zero, the model has overfitted, and the step
    performs gradient ascent on it instead.
    """
    positive_mass = prior * positive / positive.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass
    ridge, learning_rate, momentum = 1e-4, 1.0, 0.9
    weights, velocity = np.zeros((2, features.shape[1]))
    for _ in range(steps):
        scores = sigmoid(features @ weights)
        score_gradient = (
            negative_mass - positive_mass
            if negative_mass @ scores >= 0
            else -negative_mass
        )
        velocity = (
            momentum * velocity
            + features.T @ (score_gradient * scores * (1 - scores))
            + ridge * weights
        )
        weights = weights - learning_rate * velocity
    return weights


def train_quality_model(
    stats_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train on the output of ``compute_text_statistics``, using the ``doc_id`` values in ``trusted_df`` as positives.

    All documents with words form the unlabelled set. The ``prior`` is estimated unless provided. Null,
    duplicate and unknown trusted IDs are ignored. Without trusted documents, every text with words scores 0.5.
    """
    features, positive, unlabelled = _profile_counts(stats_df, trusted_df)
    prior = estimate_prior(features, positive, unlabelled) if prior is None else prior
    if not positive.any():
        return QualityModel([0.0] * len(_FEATURE_THRESHOLDS), 0.0, prior)
    *weights, bias = minimise_non_negative_risk(
        features, positive.sum(0), unlabelled.sum(0), prior
    ).tolist()
    return QualityModel(weights, bias, prior)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``quality`` column, a score from 0 to 1, on the output of ``compute_text_statistics``.

    All rows are preserved, and identical texts of any length get the same score. Null texts and texts without words score 0.
    """
    logit = sum(
        (
            weight * feature
            for weight, feature in zip(
                model.weights, _threshold_features(), strict=True
            )
        ),
        model.bias,
    )
    return stats_df.withColumn(
        "quality", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag. Negative labels (0) are not used."""
    stats_df = compute_text_statistics(read_corpus(spark, data_dir))
    model = train_quality_model(
        stats_df, read_training_labels(spark, data_dir, "quality").filter("label = 1")
    )
    return prediction_report(
        score_quality(stats_df, model), "quality", QUALITY_THRESHOLD
    )
