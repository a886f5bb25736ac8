"""Test text statistics against a Python reference, and both quality filters on synthetic high- and low-quality text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.actions import local_frame
from footfall.llm.quality_classifier import (
    run_quality_scores,
    score_quality,
    train_quality_model,
)
from footfall.llm.quality_rules import apply_quality_rules, run_quality_rules
from footfall.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from footfall.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_random_texts,
    prose,
    read_rows,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_and_base_rules_match_python_reference(spark, tmp_path):
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "a b a b a\n",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
        "\u00a0",
        "#",
        "<é>",
        "\U0001f41f",
    ]
    texts = [
        *generate_random_texts(1, fragments, longest=60),
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 400_000) + " z" * 6,
    ]
    report = run_quality_rules(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert_rows(
        report.drop("kept", "distance"),
        [(n, *reference_statistics(text or "")) for n, text in enumerate(texts)],
    )
    assert report.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_detects_outliers_per_source(spark):
    rng = random.Random(2)

    def make_menu_text():
        return prose(rng, 200).replace(" ", " | ")

    inliers = (
        [("blog", prose(rng, 200)) for _ in range(60)]
        + [(None, make_menu_text()) for _ in range(60)]
        + [("lone", make_menu_text())]
    )
    outliers = (
        [("blog", make_menu_text()) for _ in range(12)]
        + [("blog", make_menu_text())] * 100
        + [(None, prose(rng, 200))]
    )
    rows = [
        (n, text, None, source, None)
        for n, (source, text) in enumerate(inliers + outliers)
    ]
    docs = with_extra_columns(
        table(spark, [*rows, (None, *rows[0][1:]), rows[0]]), "kept", "group", "n_words"
    )
    expected = [(n, n < len(inliers)) for n in range(len(rows))] + [
        (None, True),
        (0, True),
    ]
    assert_rows(apply_quality_rules(docs).select("doc_id", "kept"), expected)


def test_robust_estimates_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    clean = rng.multivariate_normal([50, -20], covariance, 8000)
    rows = [("clean", row) for row in clean.tolist()] + [("one", [1.0, 2.0])]
    rows += [
        ("mixed", row)
        for row in [*clean.tolist(), *rng.normal(400, 5, (2000, 2)).tolist()]
    ]
    vectors = local_frame(spark, rows, "group string, vector array<double>")
    estimates = {
        row.group: row.estimate
        for row in fit_robust_covariance(vectors, 2, tolerance=0.005).collect()
    }
    whitening = np.reshape(estimates["clean"].whitening, (2, 2))
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.12)
    assert np.allclose(
        [estimates["clean"].center, estimates["mixed"].center], [50, -20], atol=2
    )
    assert estimates["one"].center == [1, 2]


@pytest.mark.parametrize(
    "share, degrees, quantile",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.999, 8, 26.1245)],
)
def test_chi_squared_quantiles_match_reference_values(share, degrees, quantile):
    assert chi_squared_quantile(share, degrees) == pytest.approx(quantile, abs=1e-4)


def test_classifier_estimates_prior_and_detects_low_quality_from_positive_labels_only(
    spark,
):
    rng = random.Random(4)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:60] * 20,
    ]
    texts = [prose(rng, 150) for _ in range(900)] + [
        corrupt(prose(rng, 150)) for corrupt in corruptions * 200
    ]
    statistics = compute_text_statistics(
        with_extra_columns(
            make_documents_df(spark, [*texts, None, ""]), "quality", "statistics"
        )
    )
    trusted_ids = local_frame(
        spark, [*zip(range(300)), (0,), (None,), (-5,)], "doc_id bigint"
    )
    model = train_quality_model(statistics, trusted_ids)
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_quality(statistics, model).select("doc_id", "quality")
            )
        ]
    )
    assert model.prior == pytest.approx(0.6, abs=0.04)
    assert (
        (scores[300:900] >= 0.5).all()
        and (scores[900:] < 0.5).all()
        and (scores[-2:] == 0).all()
    )


def test_predicts_held_out_quality_labels(spark, large_extract):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_extract, "labels")
    }
    report = collect_sorted_rows(run_quality_scores(spark, large_extract))
    bad_doc_preds, good_doc_preds = (
        [row[3] for row in report if row[1] and true_labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert len(report) == len(read_rows(large_extract))
    assert sum(good_doc_preds) >= 0.98 * len(good_doc_preds) and sum(
        bad_doc_preds
    ) <= 0.05 * len(bad_doc_preds)


def test_classifier_returns_neutral_score_without_trusted_documents(spark, tmp_path):
    rows = [(None, "a few words", None, None, None)] * 2 + [(1, None, None, None, None)]
    report = run_quality_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=[(1, None, None)])
    )
    assert_rows(report.select("doc_id", "score"), [(None, 0.5), (None, 0.5), (1, 0.0)])


@pytest.mark.parametrize("query", [run_quality_scores, run_quality_rules])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).isEmpty()
