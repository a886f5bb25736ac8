"""Test the license scan against a reference that uses Python regexes and pairwise match comparison."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from footfall.llm.license_rules import LICENSE_RULES, LicenseRule
from footfall.llm.licenses import run_license_scan, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_random_texts,
    tokenize_words,
    get_physical_plan,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def collect_detections(spark, texts, rules=LICENSE_RULES):
    scans = dict(
        scan_licenses(make_documents_df(spark, texts), rules)
        .select("doc_id", "license_scan.detections")
        .collect()
    )
    return [
        [(match.start, match.end, match.label) for match in scans[doc_id]]
        for doc_id in range(len(texts))
    ]


def brute_force_detections(text, rules):
    """Return the expected detections by applying every rule without the keyword prefilter and suppressing matches pairwise."""
    normalized = " ".join(tokenize_words(text))
    candidates = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(other, match):
        if other[3].priority == match[3].priority:
            return (
                other[0] <= match[0]
                and match[1] <= other[1]
                and (other[:2] != match[:2] or other[2] < match[2])
            )
        return (
            other[3].priority > match[3].priority
            and other[0] < match[1]
            and match[0] < other[1]
        )

    detections = [
        match
        for match in candidates
        if match[3].base or not any(suppresses(other, match) for other in candidates)
    ]
    return sorted((start, end, rule.label) for start, end, _, rule in detections)


def test_counts_base_phrases_as_consecutive_words(spark, tmp_path):
    fragments = [
        "CC",
        "by",
        "cc-BY",
        " nc",
        "General Public",
        "LICENSE",
        "all rights",
        "reserved",
    ]
    texts = [
        *generate_random_texts(1, [*fragments, " ", " ", "\n", "_", "é"]),
        *EDGE_CASE_TEXTS,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = tokenize_words(text)
        phrases = [
            (offset, " ".join(words[offset : offset + length]))
            for offset in range(len(words))
            for length in (2, 3)
        ]
        base_matches = {
            offset: BASE_PHRASES[phrase]
            for offset, phrase in phrases
            if phrase in BASE_PHRASES
        }
        labels = ",".join(
            sorted(
                {label for _, _, label in brute_force_detections(text, LICENSE_RULES)}
            )
        )
        offset_bounds = min(base_matches, default=None), max(base_matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(base_matches),
                *offset_bounds,
                ",".join(sorted(set(base_matches.values()))),
                labels,
            )
        )
    report = run_license_scan(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert_rows(report.drop("score"), expected)
    assert report.filter(
        "NOT (score BETWEEN 0 AND 1 AND (score = 0) = (labels = ''))"
    ).isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))


def test_keyword_prefilter_does_not_drop_matches(spark):
    fast_settings = settings(database=None, phases=[Phase.generate], derandomize=True)
    texts = [
        find(st.from_regex(rule.pattern, fullmatch=True), bool, settings=fast_settings)
        for rule in LICENSE_RULES
    ]
    assert all(
        rule.keyword in text.split()
        for rule, text in zip(LICENSE_RULES, texts, strict=True)
    )
    assert collect_detections(spark, texts) == [
        brute_force_detections(text, LICENSE_RULES) for text in texts
    ]


def test_suppression_matches_brute_force(spark):
    patterns = [
        "a",
        "a b",
        "a b",
        "b c",
        "a b c",
        "c a",
        "b",
        "c c a",
        "b(?: c)+",
        "a a",
    ]
    rules = [
        LicenseRule(f"r{n}", pattern[0], pattern, n % 3, 0.5, base=n == 6)
        for n, pattern in enumerate(patterns)
    ]
    rules.append(rules[1]._replace(label="tie"))
    texts = generate_random_texts(2, ["a ", "b ", "c ", "d "])
    assert collect_detections(spark, texts, rules) == [
        brute_force_detections(text, rules) for text in texts
    ]


def test_specific_notice_suppresses_nested_generic_matches(spark):
    notices = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
        "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1", "gpl"],
        "Er kam mit dem Apache.": [],
    }
    assert [
        [label for _, _, label in detections]
        for detections in collect_detections(spark, list(notices))
    ] == list(notices.values())


def test_scans_long_text_without_truncation(spark):
    (detections,) = collect_detections(
        spark, ["All rights reserved. " * 40_000 + "x" * 500_000 + " MIT License"]
    )
    assert len(detections) == 40_001 and detections[-1] == (120_001, 120_003, "mit")


@pytest.mark.parametrize("copies", [0, 2])
def test_rows_and_extra_columns_pass_through(spark, copies):
    docs = with_extra_columns(
        table(spark, [(None, "cc by", None, None, None)] * copies),
        "license_scan",
        "words",
    )
    assert_rows(
        scan_licenses(docs).select("doc_id", "words", "license_scan.n_words"),
        [(None, "words", 2)] * copies,
    )
