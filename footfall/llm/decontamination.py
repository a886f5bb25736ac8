"""Detect benchmark passages in training documents, and remove the passages or the documents.

The hashes of all benchmark n-grams are broadcast, so documents are scanned map-side. Wherever a word starts
some benchmark n-gram, the candidate n-gram is looked up by hash and then compared word for word to rule out
collisions. Only matches and one row per document are shuffled. Uses only built-in Spark functions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import (
    SEPARATORS,
    normalize_words,
    let,
    find_regex_matches,
    preceding_max_ends,
    replace_spans,
    sanitize_text,
)
from footfall.operators.lookup import broadcast_if_small
from footfall.scratch import materialize

NGRAM_SIZE = 13
# A document is contaminated if benchmark matches cover at least this percentage of its words.
CONTAMINATION_THRESHOLD_PERCENT = 5
# A benchmark n-gram table larger than this is broadcast in buckets, with one document scan per bucket.
MAX_BROADCAST_BYTES = 128 << 20


def _with_words(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` and the tokenized ``words``. Using a generator keeps filters from recomputing them."""
    words = F.array_remove(F.split(normalize_words(sanitize_text()), " "), "")
    return (
        df.select(*cols, "text")
        .select("*", F.explode(F.array(words)).alias("words"))
        .drop("text")
    )


def build_benchmark_ngrams(benchmark: DataFrame, width: int = NGRAM_SIZE) -> DataFrame:
    """Return each distinct n-gram of ``width`` words as ``window``, with its ``hash`` and source ``items``.

    An item with fewer than ``width`` words is treated as a single n-gram.
    """
    items = _with_words(benchmark, "item_id").filter("size(words) > 0")
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    )
    ngrams = items.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", width).alias("words")
    )
    distinct_ngrams = ngrams.groupBy("words").agg(
        F.collect_set("item_id").alias("items")
    )
    return distinct_ngrams.selectExpr(
        "xxhash64(words) AS hash", "words AS window", "items"
    )


def _row_fingerprint() -> Column:
    """Hash the id and text to identify a row even when ids are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def _find_ngram_matches(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return verified matches of ``ngrams`` as ``span`` and ``items``, plus a null-span sentinel row per document."""
    tokenized = _with_words(docs, "doc_id", _row_fingerprint().alias("fingerprint"))
    starts = tokenized.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("start")
    )
    is_sentinel = F.col("start") == F.size("words")
    ngram = F.col("window")
    prefixes = ngrams.groupBy(F.xxhash64(ngram[0]).alias("first")).agg(
        F.collect_set(F.size(ngram)).alias("widths")
    )
    candidates = starts.join(
        F.broadcast(prefixes),
        F.xxhash64(F.get("words", "start")) == F.col("first"),
        "left",
    )
    probes = candidates.filter(F.isnotnull("widths") | is_sentinel).select(
        "*", F.explode_outer("widths").alias("width")
    )

    passage = F.slice("words", F.col("start") + 1, "width")
    span = F.struct("start", (F.col("start") + F.size(ngram)).alias("end"))
    joined = probes.join(
        F.broadcast(ngrams), F.xxhash64(passage) == F.col("hash"), "left"
    )
    return joined.filter((ngram == passage) | is_sentinel).select(
        "doc_id",
        "fingerprint",
        F.size("words").cast("long").alias("n_words"),
        F.when(~is_sentinel, span).alias("span"),
        "items",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge_runs(max_ends: Column, starts: Column) -> Column:
        def merge_run(start_idx: Column, i: Column) -> Column:
            end_idx = F.coalesce(F.get(starts, i + 1), F.size(spans))
            return F.struct(
                spans[start_idx].start.alias("start"), max_ends[end_idx].alias("end")
            )

        return F.transform(starts, merge_run)

    def find_run_starts(max_ends: Column) -> Column:
        return F.array_compact(
            F.transform(
                spans, lambda span, i: F.when((i == 0) | (span.start > max_ends[i]), i)
            )
        )

    return let(
        preceding_max_ends(spans.end),
        lambda max_ends: let(
            find_run_starts(max_ends), lambda starts: merge_runs(max_ends, starts)
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram of a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Returns ``doc_id``,
    a ``fingerprint`` of id and text, ``n_words``, the merged ``spans`` of matched words, the sorted matching
    ``items``, the matched word count ``n_hit``, and ``contaminated``, which is true when matches cover at least
    ``threshold_percent`` of the words.

    Rows are deduplicated by id and text, with null treated as an ordinary id. Null and empty texts have no words,
    in either table. Text is never truncated. An item with a null id can match but is omitted from ``items``.
    An empty benchmark produces no matches. Other columns are ignored.
    """
    ngrams = materialize(build_benchmark_ngrams(benchmark, width), "benchmark-windows")
    row_bytes = "octet_length(array_join(window, '')) + 16 * size(window) + 8 * size(items) + 64"
    n_buckets = math.ceil(
        (ngrams.agg(F.sum(F.expr(row_bytes))).first()[0] or 1) / broadcast_bytes
    )
    scans = (
        _find_ngram_matches(docs, ngrams.filter(F.pmod("hash", n_buckets) == bucket))
        for bucket in range(n_buckets)
    )
    matches = reduce(
        DataFrame.union, (materialize(scan, "benchmark-hits") for scan in scans)
    )

    findings = matches.groupBy("doc_id", "fingerprint", "n_words").agg(
        let(F.sort_array(F.collect_set("span")), _merge_spans).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )
    return findings.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Wrap each row of ``docs`` in a ``row`` struct and join it to its findings."""
    rows = docs.select(
        F.struct("*").alias("row"), _row_fingerprint().alias("fingerprint")
    )
    join_condition = rows.row.doc_id.eqNullSafe(findings.doc_id) & (
        rows.fingerprint == findings.fingerprint
    )
    return rows.join(findings, join_condition, how)


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that ``find_contamination`` flagged as contaminated, leaving the rest unchanged."""
    contaminated = materialize(
        findings.filter("contaminated").select("doc_id", "fingerprint"), "contaminated"
    )
    return _join_findings(docs, broadcast_if_small(contaminated), "left_anti").select(
        "row.*"
    )


def remove_benchmark_passages(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove each span reported by ``find_contamination`` from ``text``, from its first word through its last."""
    text = sanitize_text("row.text")

    def remove_spans(words: Column) -> Column:
        def to_char_span(span: Column) -> Column:
            return F.struct(
                words[span.start].start.alias("start"),
                words[span.end - 1].end.alias("end"),
            )

        return let(
            F.transform("spans", to_char_span),
            lambda spans: replace_spans(text, spans, lambda _: F.lit("")),
        )

    cleaned_text = let(
        find_regex_matches(text, F.lit(f"[^{SEPARATORS}]+")), remove_spans
    )
    row = F.when(F.isnull("spans"), F.col("row")).otherwise(
        F.col("row").withField("text", cleaned_text)
    )
    passages = materialize(
        findings.filter("n_hit > 0").select("doc_id", "fingerprint", "spans"),
        "passages",
    )
    return (
        _join_findings(docs, passages, "left").select(row.alias("row")).select("row.*")
    )


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and matched word counts, matching item count and digest, and contamination flag."""
    findings = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
