"""Adaptive quality rules that reject outlier documents within each language and source.

Two fixed rules are applied first. The statistics of the remaining documents are transformed to be roughly
normal, a robust mean and covariance are fitted per group, and outliers are detected by Mahalanobis distance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from footfall.llm.text_statistics import compute_text_statistics
from footfall.operators.lookup import skew_aware_lookup
from footfall.scratch import materialized

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature's SQL expression to its scale: a difference too small to indicate a change in quality.
FEATURE_TRANSFORMS = {
    "ln(word_chars / n_words)": 0.1,
    "ln(n_words / n_lines)": 0.5,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.1,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_echo_words / n_words)": 0.07,
}


def apply_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    tail_probability: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``group_cols``, the text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    Documents that are too short or too repetitive fail the base rules and have a null distance. The rest
    are kept unless the p-value of their Mahalanobis distance, assuming normal data, is below ``tail_probability``.
    A group's estimate is robust to outliers as long as ``support_fraction`` of its documents are inliers.

    Null and empty texts fail the base rules, and long texts are not truncated. A null language or source is
    a distinct grouping value. Duplicate rows are preserved, but feature vectors are deduplicated before
    fitting so that copies cannot bias the estimate. A group's only document is never an outlier.
    Other columns are ignored.
    """
    stats_df = compute_text_statistics(docs, *group_cols)
    n_features = len(FEATURE_TRANSFORMS)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    vector = F.when(
        ~base_failed,
        F.array(
            *(
                F.expr(transform) / scale
                for transform, scale in FEATURE_TRANSFORMS.items()
            )
        ),
    )
    features_df = stats_df.withColumns(
        {"group": F.to_json(F.struct(*group_cols)), "vector": vector}
    )
    with materialized(
        features_df.filter(~base_failed).select("group", "vector").distinct(), "vectors"
    ) as vectors_df:
        estimates_df = fit_robust_covariance(vectors_df, n_features, support_fraction)

    joined_df = skew_aware_lookup(
        features_df,
        estimates_df,
        "group",
        "estimate",
        weight="rows",
        spread_by=stats_df.columns,
    )
    distance = F.sqrt(squared_mahalanobis_distance(n_features))
    cutoff = chi_squared_quantile(1 - tail_probability, n_features) ** 0.5
    scored_df = joined_df.select(
        *stats_df.columns, base_failed.alias("base_failed"), distance.alias("distance")
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, ``base_failed`` and ``kept`` flags, and Mahalanobis distance."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results_df = apply_quality_rules(read_corpus(spark, data_dir))
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
