"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.actions import local_frame
from footfall.llm.boosting import fit_boosted_trees
from footfall.llm.pii import (
    default_pii_model,
    find_pii,
    redact_pii,
    run_pii_scan,
    train_pii_model,
)
from footfall.llm.pii_examples import ANNOTATED_SCHEMA, generate_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_random_texts,
    get_physical_plan,
    sha256,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


BASE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return default_pii_model(spark)


def collect_redacted_texts(spark, model, texts):
    return [
        text
        for _, text in sorted(
            redact_pii(make_documents_df(spark, texts), model)
            .select("doc_id", "text")
            .collect()
        )
    ]


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "0",
        "1",
        "255",
        "256",
        "1.2",
        "4111",
        "\U0001f41f",
    ]
    texts = [
        *generate_random_texts(1, [*fragments, "4111 1111 1111 1111", "+1 555"], 1500),
        "a@b.c_x@d.e",
        "0255.1.1.00",
        *EDGE_CASE_TEXTS,
    ]
    report = run_pii_scan(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    for row, text in zip(sorted(report.collect()), texts, strict=True):
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern, is_valid in BASE_RULES
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        serialized_spans = ",".join(spans)
        assert row[1:6] == (
            *(serialized_spans.count(kind) for kind, *_ in BASE_RULES),
            sha256(serialized_spans),
        ), text
        assert set(spans) <= set(row.spans.split(","))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))


def test_model_recall_and_precision_on_unseen_sentences(spark, model):
    rows = find_pii(generate_examples(spark, 1500, seed=99), model).collect()
    expected, predicted = (
        {(n, *span[:3]) for n, row in enumerate(rows) for span in row[column]}
        for column in ("spans", "pii")
    )
    predicted_non_base = {
        (n, *span[:3])
        for n, row in enumerate(rows)
        for span in row.pii
        if not span.base
    }
    assert len(expected & predicted) >= 0.95 * len(expected)
    assert len(expected & predicted_non_base) >= 0.95 * len(predicted_non_base) > 300


def test_context_resolves_ambiguous_formats(spark, model):
    sentences = {
        "please call 4155550132 today": "please call [PHONE] today",
        "your order 4155550132 today": "your order 4155550132 today",
        "on 2021-03-14 we sold 12 345 678 items": "on 2021-03-14 we sold 12 345 678 items",
        "ask kim [at] example [dot] org, or (415) 555-0132.": "ask [EMAIL], or [PHONE].",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "+1 (415) 555-0132 4111111111111111 or 10.0.0.61 5500005555555559": "[PHONE] [CARD] or [IP] [CARD]",
        "\ufeff\U0001f41f a@b.example\ufeff 10.0.0.1@c.example!": "\ufeff\U0001f41f [EMAIL]\ufeff [EMAIL]!",
    }
    assert collect_redacted_texts(spark, model, [*sentences, *EDGE_CASE_TEXTS]) == [
        *sentences.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_handles_long_tokens_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.example " * 10_000,
    ]
    assert collect_redacted_texts(spark, model, texts) == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 10_000,
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_rows_and_extra_columns_pass_through(spark, model, copies):
    docs = with_extra_columns(
        table(spark, [(None, "a@b.example", None, None, None)] * copies), "pii", "spans"
    )
    assert_rows(
        redact_pii(docs, model),
        [(None, "[EMAIL]", None, None, None, "pii", "spans")] * copies,
    )
    assert_rows(
        find_pii(docs, model).select("pii.kind", "spans"),
        [(["email"], "spans")] * copies,
    )


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        train_pii_model(
            local_frame(spark, [(None, None), ("plain words", [])], ANNOTATED_SCHEMA)
        )


def test_boosted_trees_learn_interaction_and_spark_logits_match_numpy(spark):
    features = np.random.default_rng(1).normal(size=(1500, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    trees = fit_boosted_trees(features[:1000], labels[:1000].astype(float))
    assert ((trees.logits(features[1000:]) > 0) == labels[1000:]).mean() > 0.93
    scored = local_frame(spark, zip(features.tolist()), "row array<double>").select(
        trees.logit_column(F.col("row"))
    )
    assert np.allclose([logit for (logit,) in scored.collect()], trees.logits(features))
