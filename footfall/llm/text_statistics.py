"""Character, word and line statistics shared by the quality classifier and the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import (
    batch_udf,
    to_byte_buffer,
    splitmix64,
    split_words,
    run_start_mask,
    hash_word_ngrams,
)
from footfall.llm.expressions import sanitize_text
from footfall.scratch import materialize

REPEAT_NGRAM_SIZE = 5

# The ASCII characters counted by each statistic.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": ".,;:!?",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the code points in each text's words, in total and by character class.

    Whitespace and UTF-8 continuation bytes map to the last class, which is not counted.
    """
    other_class = len(_CHARACTER_CLASSES)
    ignored_class = len(_CHARACTER_CLASSES) + 1
    byte_classes = np.full(256, other_class, np.uint8)
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = ignored_class
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_classes[list(characters.encode())] = class_id
    buffer, offsets = to_byte_buffer(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * (ignored_class + 1), np.diff(offsets))
        + byte_classes[buffer]
    )
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * (ignored_class + 1))
        .reshape(-1, ignored_class + 1)
        .T
    )
    return {
        "word_chars": counts[:ignored_class].sum(0),
        **dict(zip(_CHARACTER_CLASSES, counts, strict=False)),
    }


def _word_text_indices(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the parent text indices of all words, words in n-grams repeated within a text, and consecutive duplicates."""
    words, text_indices = split_words(texts)
    text_word_keys = text_indices * len(words.dictionary) + words.indices.to_numpy()
    ngram_hashes, starts = hash_word_ngrams(
        splitmix64(text_word_keys), text_indices, REPEAT_NGRAM_SIZE
    )
    order = np.argsort(ngram_hashes)
    duplicate_positions = np.flatnonzero(~run_start_mask(ngram_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_positions - 1, duplicate_positions])]
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeated_starts + offset] = True
    is_consecutive_duplicate = ~run_start_mask(text_word_keys)
    return {
        "n_words": text_indices,
        "n_repeat_words": text_indices[is_repeated],
        "n_echo_words": text_indices[is_consecutive_duplicate],
    }


def _line_text_indices(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the parent text indices of all non-blank lines and of those that duplicate an earlier line in their text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    return {
        "n_lines": text_indices,
        "n_dup_lines": text_indices[
            ~run_start_mask(
                text_indices, line_ids[np.lexsort([line_ids, text_indices])]
            )
        ],
    }


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    indices_by_statistic = _word_text_indices(texts) | _line_text_indices(texts)
    counts = {
        name: np.bincount(text_indices, minlength=len(texts))
        for name, text_indices in indices_by_statistic.items()
    }
    counts |= _character_counts(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTIC_COLUMNS],
        STATISTIC_COLUMNS,
    )


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the ``STATISTIC_COLUMNS`` of each full ``text``, materialized for reuse.

    Words are split on ASCII whitespace. All counts are 0 for null or empty text. Duplicate rows are
    preserved, and other columns are ignored, regardless of name.
    """
    return_schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    stats_df = docs.select(
        "doc_id",
        *passthrough_cols,
        batch_udf(
            lambda: _compute_batch_statistics, return_schema, sanitize_text()
        ).alias("statistics"),
    )
    return materialize(
        stats_df.select("doc_id", *passthrough_cols, "statistics.*"), "text-statistics"
    )
