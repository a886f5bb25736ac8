"""PII detection and redaction: generators propose candidate spans, and boosted trees classify them.

Spans that pass strict format validation are *base* spans and are always reported. For the others, the
model score is calibrated to a probability and compared with a per-kind threshold tuned to a target precision.
The model is embedded as a literal, so a scan is one projection of built-in functions, with no shuffle or Python UDF.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.boosting import BoostedTrees, fit_boosted_trees
from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import (
    nested_literal,
    count_occurrences,
    let,
    preceding_max_ends,
    replace_spans,
    sort_array_by,
    format_spans,
    sanitize_text,
)
from footfall.llm.logistic import fit_logistic, sigmoid
from footfall.llm.pii_candidates import BASE_KINDS, KINDS, candidates, features
from footfall.llm.pii_examples import generate_examples


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the ``slope`` and ``offset`` that calibrate their logits, and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return 1 / (
            1
            + F.exp(
                -self.slope * self.trees.logit_column(features(candidate)) - self.offset
            )
        )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold, starting at 0.5, that meets ``target_precision``, or 1.0 if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected = labels[probabilities >= threshold]
        if selected.sum() >= target_precision * len(selected):
            return float(threshold)
    return 1.0


def train_pii_model(
    annotated_df: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 100_000,
) -> PiiModel:
    """Train a PII model from ``text`` and its ground-truth ``spans``, each with a kind, start and end.

    Candidates that exactly match a ground-truth span are positives. At most ``max_candidates``, sampled by hash,
    are collected: two thirds train the trees, and the rest are held out for calibration and threshold selection.
    Raises ``ValueError`` if the texts contain too few candidates.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start == candidate.start)
            & (span.end == candidate.end)
        )

    candidates_df = annotated_df.select(
        "spans", F.explode(let(sanitize_text(), candidates)).alias("candidate")
    )
    is_positive = F.exists("spans", matches_candidate).eqNullSafe(True)
    labelled_df = candidates_df.select(
        features(candidate), is_positive, F.xxhash64(candidate)
    ).toDF("features", "label", "draw")
    sample = labelled_df.orderBy("draw", "label").limit(max_candidates).collect()
    if len(sample) < 3:
        raise ValueError("the annotated texts hold too few candidates to learn from")

    feature_matrix, labels = np.array([row.features for row in sample]), np.array(
        [row.label for row in sample], float
    )
    holdout_mask = np.arange(len(sample)) % 3 == 0
    trees = fit_boosted_trees(feature_matrix[~holdout_mask], labels[~holdout_mask])
    feature_matrix, labels = feature_matrix[holdout_mask], labels[holdout_mask]
    logits = trees.logits(feature_matrix)
    slope, offset = fit_logistic(
        np.column_stack([logits, np.ones(len(logits))]), labels
    ).tolist()
    probabilities = sigmoid(slope * logits + offset)
    kind_ids = feature_matrix[:, : len(KINDS)].argmax(1)
    thresholds = {
        kind: _select_threshold(
            probabilities[kind_ids == i], labels[kind_ids == i], target_precision
        )
        for i, kind in enumerate(KINDS)
    }
    return PiiModel(trees, slope, offset, thresholds)


def default_pii_model(spark: SparkSession) -> PiiModel:
    """Train the default model on synthetic examples. Training is deterministic and takes a few seconds."""
    return train_pii_model(generate_examples(spark))


def _detect_pii_spans(text: Column, model: PiiModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "base")
        )
        return F.struct(*fields, model.probability(candidate).alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            preceding_max_ends(spans.end),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.base | (span.end > max_ends[i])
            ),
        )

    thresholds = nested_literal(model.thresholds, "map<string, double>")
    scored = F.transform(candidates(text), score_candidate)
    selected = F.filter(
        scored, lambda span: span.base | (span.probability >= thresholds[span.kind])
    )
    return let(
        sort_array_by(
            selected,
            lambda span: [span.start, -span.end, ~span.base, -span.probability],
        ),
        drop_nested_spans,
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace the ``pii`` column with the detected spans, sorted by start offset.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability`` and a ``base``
    flag. Only base spans may be nested in another span; other spans with identical offsets are
    deduplicated by highest probability. All rows are preserved, including duplicates, and only ``text``
    is read. Null or empty text yields no spans, and long texts are not truncated.
    """
    return docs.withColumn(
        "pii", let(sanitize_text(), lambda text: _detect_pii_spans(text, model))
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are left unchanged.
    """

    def redact_text(text: Column, spans: Column) -> Column:
        replaced = replace_spans(
            text, spans, lambda span: F.format_string("[%S]", span.kind)
        )
        return F.when(F.size(spans) > 0, replaced).otherwise(F.col("text"))

    redacted = let(
        sanitize_text(),
        lambda text: let(
            _detect_pii_spans(text, model), lambda spans: redact_text(text, spans)
        ),
    )
    return docs.withColumn("text", redacted)


def run_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all detected spans sorted by kind and start offset."""
    pii_df = find_pii(read_corpus(spark, data_dir), default_pii_model(spark))
    sorted_spans = sort_array_by(
        F.col("pii"),
        lambda span: [F.array_position(F.lit(list(KINDS)), span.kind), span.start],
    )
    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.base)
    return pii_df.select("doc_id", sorted_spans.alias("spans")).select(
        "doc_id",
        *(
            count_occurrences(base_spans.kind, kind).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
