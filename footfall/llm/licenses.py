"""Detect licenses and rights statements using prioritized regex rules.

A rule is evaluated only if the text contains its keyword, so most texts skip rule matching entirely.
The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import (
    nested_literal,
    normalize_words,
    let,
    find_regex_matches,
    preceding_max_ends,
    prefix_scan,
    sort_array_by,
    sanitize_text,
)
from footfall.llm.license_rules import LICENSE_RULES, LicenseRule

_RULE_SCHEMA = "struct<rule: int, label: string, pattern: string, priority: int, confidence: double, base: boolean>"


def _rules_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        by_keyword[rule.keyword].append(
            {**rule._asdict(), "rule": rule_index, "pattern": whole_word_pattern}
        )
    return nested_literal(by_keyword, f"map<string, array<{_RULE_SCHEMA}>>")


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return a rule's matches with word offsets ``start`` (inclusive) and ``end`` (exclusive)."""
    fields = [
        rule[name].alias(name)
        for name in ("label", "rule", "priority", "confidence", "base")
    ]
    matches = find_regex_matches(text, rule.pattern, measure=_count_spaces)
    return F.transform(
        matches,
        lambda m: F.struct(m.start.alias("start"), (m.end + 1).alias("end"), *fields),
    )


def _suppress_overlaps(detections: Column) -> Column:
    """Drop non-base detections that overlap one of higher priority or are contained in one of equal priority.

    ``detections`` must be sorted so that each span follows all spans that contain it. Each priority then needs
    only running minima and maxima instead of pairwise comparisons.
    """

    def filter_at_priority(priority: Column) -> Column:
        same_priority_ends = F.transform(
            detections, lambda match: F.when(match.priority == priority, match.end)
        )
        higher_priority = F.transform(
            detections, lambda match: F.when(match.priority > priority, match)
        )
        running_bounds = F.struct(
            preceding_max_ends(same_priority_ends).alias("peer_reach"),
            preceding_max_ends(higher_priority.end).alias("stronger_reach"),
            F.reverse(prefix_scan(F.reverse(higher_priority.start), F.least)).alias(
                "stronger_start"
            ),
        )

        def should_keep(match: Column, i: Column, bounds: Column) -> Column:
            overlaps_higher = (bounds.stronger_reach[i] > match.start) | (
                bounds.stronger_start[i] < match.end
            )
            suppressed = (
                overlaps_higher | (bounds.peer_reach[i] >= match.end)
            ).eqNullSafe(True)
            return (match.priority == priority) & (match.base | ~suppressed)

        return let(
            running_bounds,
            lambda bounds: F.filter(
                detections, lambda match, i: should_keep(match, i, bounds)
            ),
        )

    return F.sort_array(
        F.flatten(
            F.transform(F.array_distinct(detections.priority), filter_at_priority)
        )
    )


def license_scan(text: Column, rules: Sequence[LicenseRule] = LICENSE_RULES) -> Column:
    """Return ``n_words`` and ``detections`` sorted by position, each with its word span, label, rule and confidence."""
    by_keyword = _rules_by_keyword(rules)

    def scan(normalized: Column, words: Column) -> Column:
        keywords = F.array_intersect(words, F.map_keys(by_keyword))
        candidate_rules = F.flatten(
            F.transform(keywords, lambda keyword: by_keyword[keyword])
        )
        matches = F.flatten(
            F.transform(
                candidate_rules, lambda rule: _find_rule_matches(normalized, rule)
            )
        )
        sorted_matches = sort_array_by(
            matches, lambda match: [match.start, -match.end, match.rule]
        )
        n_words = F.when(normalized == "", 0).otherwise(F.size(words)).cast("long")
        return F.struct(
            n_words.alias("n_words"),
            let(sorted_matches, _suppress_overlaps).alias("detections"),
        )

    return let(
        normalize_words(text),
        lambda norm: let(F.split(norm, " "), lambda words: scan(norm, words)),
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Add or replace the ``license_scan`` column of ``docs``; see ``license_scan`` for its contents.

    All rows are kept, including duplicates, and only ``text`` is read. A null or empty text has no words and
    no detections. Texts are never truncated. Ties between identical matches go to the earlier rule.
    """
    return docs.withColumn("license_scan", license_scan(sanitize_text(), rules))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base phrase positions and labels, all detected labels, and maximum confidence."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections.label)), ",")

    scan_results = scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "license_scan.*"
    )
    all_detections = F.col("detections")
    base_detections = F.filter(all_detections, lambda detection: detection.base)
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.start).cast("long").alias("first_word"),
        F.array_max(base_detections.start).cast("long").alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        F.coalesce(F.array_max(all_detections.confidence), F.lit(0.0)).alias("score"),
    )
