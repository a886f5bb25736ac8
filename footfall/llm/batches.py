"""Helpers for Python UDFs that process Arrow batches of text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def batch_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply an Arrow UDF to ``column``, calling ``make_batch_fn`` once per task to create the batch function.

    Processing a batch uses tens of times its size in memory, so this lowers Spark's default batch limit
    from 64 MB to 1 MB unless the session sets its own. A text larger than the limit is not split.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SIZE_SETTING, None) is None:
        conf.set(_BATCH_SIZE_SETTING, "1m")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield batch_fn(batch)
            # Arrow's memory pool would otherwise retain freed memory, and the worker outlives the task.
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer, along with their offsets into it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return all words in order and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_word_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and starting word index of each word n-gram that lies within a single text."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for shift in range(1, n):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[shift : shift + num_ngrams]
    starts = np.flatnonzero(
        text_indices[:num_ngrams] == text_indices[n - 1 : n - 1 + num_ngrams]
    )
    return ngram_hashes[starts], starts


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start
