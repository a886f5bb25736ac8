"""End-to-end tests of the corpus pipeline on synthetic documents, with one injected case per stage."""

import random

import corpus_pipeline
from footfall.llm.corpus import read_corpus
from tests.llm.corpora import (
    make_document_rows,
    insulting,
    make_labelled_texts,
    prose,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_rows


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    texts, labels = zip(*make_labelled_texts(), strict=True)
    benchmark_text = prose(rng, 20)
    pii_prefix = prose(rng, 50)
    injected_texts = [
        insulting(rng, 120),
        texts[1],
        f"{texts[2]} more",
        f"{prose(rng, 100)} {benchmark_text}",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [*texts, *injected_texts, f"{pii_prefix} kim@mail.example", None, ""]
        ),
        labels=[(doc_id, 1, label) for doc_id, label in enumerate(labels)],
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, corpus_dir)
    expected_texts = [
        *(text for text, label in zip(texts, labels, strict=True) if not label),
        f"{pii_prefix} [EMAIL]",
        "",
    ]
    assert_rows(
        result.select("text", "n_chars"),
        [*((text, len(text)) for text in expected_texts), (None, None)],
    )
    assert result.filter("doc_id IN (1, 2)").count() == 2
    assert (
        result.filter(
            "endswith(decoded, '[</w> email</w> ]</w>') AND n_tokens * 4 = length(token_ids)"
        ).count()
        == 1
    )


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    long_text = prose(random.Random(6), 100_000)
    rows = [(None, None, None, None, None)] * 2 + [
        (1, "", None, None, 0),
        (2, long_text, "en", "web", len(long_text)),
    ]
    extra_columns = ["toxicity", "component_id", "contaminated", "pii"]
    docs = with_extra_columns(table(spark, rows), *extra_columns)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        assert_rows(
            stage(spark, docs, corpus_dir), [(*row, *extra_columns) for row in rows]
        )
    assert tokenize(spark, docs, corpus_dir).count() == len(rows)


def test_empty_corpus_returns_empty_table(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    result = corpus_pipeline.run(spark, corpus_dir)
    assert (
        result.isEmpty()
        and result.columns[:5] == read_corpus(spark, corpus_dir).columns
    )
