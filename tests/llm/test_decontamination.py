"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import duckdb
import pyarrow as pa
import pytest

from footfall.crosscheck import render_crosscheck_sql
from footfall.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
    run_benchmark_contamination,
)
from footfall.sources.extracts import get_extract_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_texts,
    tokenize_words,
    prose,
    table,
    with_extra_columns,
)
from tests.support import assert_rows, collect_sorted_rows


def reference_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_ids - {None}),
        len(hit_positions),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, 1 << 20])
def test_contamination_matches_brute_force_search(spark, broadcast_bytes):
    fragments = ["a ", "B, ", "c\n", "é-", "É ", "4_"]
    items = [
        *enumerate(generate_random_texts(1, fragments, count=8, longest=9)),
        (3, "c c"),
        (None, "4 4 4"),
        (8, None),
        (9, "?!"),
    ]
    texts = [*generate_random_texts(2, [*fragments, "filler " * 20]), *EDGE_CASE_TEXTS]
    benchmark_df = table(spark, items + items[:2], "benchmark")
    contamination_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark_df,
        width=4,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows(
        contamination_df.select("doc_id", "n_words", "items", "n_hit", "contaminated"),
        [
            (doc_id, *reference_contamination(text, items, 4))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_report_matches_crosscheck_sql(spark, sample_extract):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{get_extract_path(sample_extract, table_name)}'"
        )
    expected = collect_sorted_rows(
        pa.table(connection.sql(render_crosscheck_sql("benchmark_contamination")))
    )
    assert any(row[-1] for row in expected)
    assert_rows(run_benchmark_contamination(spark, sample_extract), expected)


def test_removes_contaminated_documents_or_matching_passages(spark):
    long_text = prose(random.Random(3), 200_000)
    texts = [
        "Say: Quiz ONE! \U0001f41f quiz, one quiz one.",
        "w " * 38 + "quiz one",
        "w " * 39 + "quiz one",
        None,
    ]
    rows = [
        (None, text, None, None, None)
        for text in [*texts, texts[0], f"{long_text} quiz one"]
    ]
    docs_df = with_extra_columns(
        table(spark, rows), "spans", "row", "fingerprint", "words"
    )
    contamination_df = find_contamination(
        docs_df,
        with_extra_columns(table(spark, [(1, "quiz one")], "benchmark"), "words"),
    )
    filtered_df = drop_contaminated(docs_df, contamination_df)
    redacted_df = remove_benchmark_passages(docs_df, contamination_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("text", "spans"),
        [(text, "spans") for text in (*texts[2:], rows[-1][1])],
    )
    expected_texts = ["Say: ! \U0001f41f ."] * 2 + [
        "w " * 38,
        "w " * 39,
        None,
        f"{long_text} ",
    ]
    assert_rows(
        redacted_df.select("text", "row"), [(text, "row") for text in expected_texts]
    )


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, ["quiz one"])
    benchmark_df = table(spark, [(1, "quiz one")], "benchmark")
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert_rows(
        find_contamination(docs_df, benchmark_df.limit(0)).select("n_words", "n_hit"),
        [(2, 0)],
    )
