"""Tests for the secret scan. All credentials are fake and grant no access."""

import re

from footfall.llm.secret_scan import run_secret_scan, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_random_texts,
    sha256,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def make_fake_token(name):
    return "ghp" + "_" + sha256(name)[:18].upper() + "Zq" * 9


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "paſsword",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\U0001f41f",
    ]
    texts = [
        *generate_random_texts(
            1, [*fragments, "0123456789abcdef", "c0ffee", "AKIA", "Q7Z2K9"], count=600
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts.append("f" * 300_000 + " token=short" * 30_000 + " passwd: long-enough")
    expected = []
    for doc_id, text in enumerate(texts):
        serialized_spans = ",".join(reference_spans(text))
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind, *_ in BASE_RULES),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    report = run_secret_scan(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert_rows(report.select(report.columns[:6]), expected)


def test_owner_count_distinguishes_examples_from_live_secrets(spark, tmp_path):
    owners_by_token = {
        "tutorial": ["a", "b", None, None],
        "own": ["a", "a", "a"],
        "forked": ["a", "b"],
    }
    occurrences = [
        (make_fake_token(name), owner)
        for name, owners in owners_by_token.items()
        for owner in owners
    ]
    occurrences.append(("postgres://app:changeme@db", "a"))
    rows = [
        (doc_id, text, "en", owner, 0)
        for doc_id, (text, owner) in enumerate(occurrences)
    ]
    secrets = scan_secrets(table(spark, rows)).selectExpr("inline(secrets)")
    expected_tokens = [
        ("github", 3, 4, "example"),
        ("github", 1, 3, "live"),
        ("github", 2, 2, "shared"),
    ]
    verdicts = secrets.select("kind", "owners", "repositories", "verdict").distinct()
    assert_rows(verdicts, [*expected_tokens, ("url", 1, 1, "placeholder")])
    reported = run_secret_scan(spark, write_corpus(tmp_path, documents=rows)).filter(
        "spans <> ''"
    )
    assert_rows(
        reported.select("doc_id", "spans"),
        [(doc_id, "github:0:40") for doc_id in range(4, 9)],
    )


def test_secret_hash_is_independent_of_variable_name(spark):
    docs = make_documents_df(spark, ["token=Zq81kLm0p", 'PASSWORD: "Zq81kLm0p"'])
    assert_rows(
        scan_secrets(docs).select("secrets.secret_sha256"),
        [([sha256("Zq81kLm0p")],)] * 2,
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(None, make_fake_token("a"), None, None, None)] * 2 + [
        (None, None, None, None, None)
    ]
    docs = with_extra_columns(
        table(spark, rows), "row", "owner", "candidates", "secrets"
    )
    assert_rows(
        scan_secrets(docs).select("doc_id", "secrets.repositories"),
        [(None, [1]), (None, [1]), (None, [])],
    )
    assert scan_secrets(docs.limit(0)).isEmpty()
