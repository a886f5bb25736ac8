"""Test toxicity scoring against held-out labels. The toxic terms are synthetic nonsense words."""

import random
import zlib

import pytest

from footfall.actions import local_frame
from footfall.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    run_toxicity_scores,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    insulting,
    make_labelled_texts,
    prose,
    read_rows,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(), (None, 1), ("", 0), strict=True)
    edge_case_labels = [(None, 1), (0, 1), (1, None), (2, 7), (999, 1)]
    return train_toxicity_model(
        make_documents_df(spark, texts),
        local_frame(spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA),
    )


def collect_scores(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts), model).select(
                "doc_id", "toxicity"
            )
        )
    ]


def test_predicts_held_out_labels(spark, large_extract):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_extract, "labels")
    }
    report = collect_sorted_rows(run_toxicity_scores(spark, large_extract))
    assert [row[:2] for row in report] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in sorted(row["doc_id"] for row in read_rows(large_extract))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in report
    )
    clean_doc_preds, toxic_doc_preds = (
        [row[3] for row in report if row[1] and true_labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert sum(toxic_doc_preds) >= 0.85 * len(toxic_doc_preds) and sum(
        clean_doc_preds
    ) <= 0.005 * len(clean_doc_preds)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts, labels = zip(*make_labelled_texts(), strict=True)
    reports = []
    for flip in (0, 1):
        label_rows = [
            (n, 1, label ^ (flip and zlib.crc32(str(n).encode()) % 3 == 1))
            for n, label in enumerate(labels)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=make_document_rows(texts),
            labels=label_rows,
        )
        reports.append(collect_sorted_rows(run_toxicity_scores(spark, corpus_dir)))
    assert reports[0] == reports[1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    clean_text = prose(rng, 100_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [clean_text, f"{clean_text} {insulting(rng, 30_000)}"]
    )
    assert clean_score < 0.1 and toxic_score >= TOXICITY_THRESHOLD


def test_scores_edge_case_texts(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert (
        scores[:4] == [0] * 4
        and all(0 <= score < TOXICITY_THRESHOLD for score in scores)
        and scores[-1] == scores[-2]
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_filter_preserves_non_toxic_rows_and_extra_columns(spark, model, copies):
    rows = [
        (None, text, None, None, None)
        for text in (None, insulting(random.Random(3), 200))
    ]
    docs = with_extra_columns(table(spark, rows * copies), "toxicity", "label")
    assert_rows(drop_toxic(docs, model), [(*rows[0], "toxicity", "label")] * copies)


def test_model_returns_neutral_score_without_labels(spark):
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), local_frame(spark, [], LABEL_SCHEMA)
    )
    assert collect_scores(spark, untrained_model, ["some words", None]) == [0.5, 0]
