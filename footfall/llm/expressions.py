"""Column expressions for words and spans. Each operates on a single row, in near-linear time in the text length."""

import json
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All non-alphanumeric ASCII characters, for use inside a regex character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Number of context characters returned on each side of a match.
CONTEXT_CHARS = 40


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of type ``schema``."""
    return F.from_json(F.lit(json.dumps(value)), schema, {"mode": "FAILFAST"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with an associative ``combine``. Stride doubling makes it O(n log n), not O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    strides = nested_literal([1 << power for power in range(31)], "array<int>")
    return let(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def preceding_max_ends(ends: Column) -> Column:
    """Return n + 1 running maxima for n span ends: the greatest end before each index, starting with 0."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def sort_array_by(values: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort an array by the keys returned by ``key_func``, breaking ties by element value."""

    def with_sort_keys(value: Column) -> Column:
        return F.struct(
            *(key.alias(f"key{i}") for i, key in enumerate(key_func(value))),
            value.alias("value"),
        )

    return F.sort_array(F.transform(values, with_sort_keys))["value"]


def sanitize_text(column: str = "text") -> Column:
    """Apply the text cleanup shared by all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def normalize_words(text: Column) -> Column:
    """Extract runs of digits, letters and non-ASCII characters, lowercase A-Z, and join them with single spaces."""
    spaced = F.trim(F.regexp_replace(text, f"(?! [^{SEPARATORS}])[{SEPARATORS}]+", " "))
    return F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase)


def find_regex_matches(
    text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start`` and ``end`` offsets in the units of ``measure``, its ``value``,
    and the context ``before`` and ``after`` it, truncated at the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: measure(gaps[i]) + measure(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - measure(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_matches_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``. Spans must be sorted by start; overlapping spans share the first's replacement."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM so a leading U+FEFF isn't consumed as one.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            preceding_max_ends(spans.end),
            lambda max_ends: rebuild_text(utf32, max_ends),
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_occurrences(values: Column, target: str) -> Column:
    """Count the occurrences of ``target`` in an array."""
    return F.size(F.filter(values, lambda value: value == target)).cast("long")
