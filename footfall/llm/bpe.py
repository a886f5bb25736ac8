"""BPE encoding and decoding of documents, using byte-level ``tokenizer.json`` files.

Texts are split into chunks at spaces, and each task caches the encoding of each distinct chunk: ``WordSplitter``
splits it into words and ``Vocabulary`` maps them to tokens. Neither encoding nor decoding requires a shuffle.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import batch_udf, to_byte_buffer, from_byte_buffer
from footfall.llm.bpe_vocabulary import Vocabulary
from footfall.llm.bpe_words import WordSplitter, original_bytes
from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import sanitize_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# A task clears its cache of encoded chunks once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 130
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not preceded by whitespace. Return the chunks and each text's first chunk index."""
    data, offsets = to_byte_buffer(texts)
    space_indices = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[space_indices - 1]
    follows_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(data[space_indices - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_word]] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


class BpeTokenizer:
    """A tokenizer loaded from a file and serializable to tasks. Truncation, padding and post-processing aren't applied.

    The pre-tokenizer must treat a space after a word as a word boundary, as byte-level pre-tokenizers do.
    Raises ``ValueError`` if the file uses unsupported options.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} isn't supported")
        self._words_of = WordSplitter(config)
        self._vocabulary = Vocabulary(config["model"])
        token_to_bytes, self._separator = (
            (original_bytes, b"") if decoder_type else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._words_of.added.items()
        }
        self._spellings = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        chunk_words = list(map(self._words_of, chunks))
        distinct_words = [
            word
            for word in set(chain.from_iterable(chunk_words))
            if isinstance(word, bytes)
        ]
        ids_by_word = dict(
            zip(
                distinct_words,
                self._vocabulary.encode_words(distinct_words),
                strict=True,
            )
        )
        ids_by_word |= {
            token_id: token_id.to_bytes(4, "little")
            for token_id in self._words_of.added.values()
        }
        return [b"".join(map(ids_by_word.get, words)) for words in chunk_words]

    def encoder(
        self, max_cache_bytes: int = MAX_CACHE_BYTES
    ) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as packed token IDs, caching encoded chunks across batches."""
        cache: dict[bytes, bytes] = {}
        cache_bytes = 0

        def encode(texts: pa.Array) -> pa.Array:
            nonlocal cache_bytes
            if cache_bytes > max_cache_bytes:
                cache.clear()
                cache_bytes = 0
            chunks, first_chunk_indices = _split_chunks(texts)
            dict_array = chunks.dictionary_encode()
            distinct_chunks = dict_array.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            cache_misses = [chunk for chunk in distinct_chunks if chunk not in cache]
            encoded = self._encode_chunks(cache_misses)
            cache.update(zip(cache_misses, encoded, strict=True))
            cache_bytes += sum(
                map(len, chain(cache_misses, encoded))
            ) + _CACHE_ENTRY_BYTES * len(cache_misses)
            id_buffer, offsets = to_byte_buffer(
                pa.array(map(cache.get, distinct_chunks), pa.large_binary()).take(
                    dict_array.indices
                )
            )
            return from_byte_buffer(id_buffer, offsets[first_chunk_indices]).cast(
                pa.binary()
            )

        return encode

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes packed token IDs to text. It captures only the token bytes and separator."""
        token_bytes = self._spellings
        separator = self._separator

        def decode(packed_ids: pa.Array) -> pa.Array:
            id_buffer, offsets = to_byte_buffer(packed_ids)
            tokens = pa.LargeListArray.from_arrays(
                offsets // 4, token_bytes.take(id_buffer.view("<u4"))
            )
            joined = pc.binary_join(tokens, pa.scalar(separator, pa.large_binary()))
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

        return decode


def default_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the 49,408-token BPE with end-of-word markers from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _count_packed_tokens(packed_ids: Column) -> Column:
    return (F.octet_length(packed_ids) / 4).cast("long")


def encode_documents(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize documents, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    IDs are packed as little-endian unsigned 32-bit integers, ready to be memory-mapped. No special tokens
    are added, but any that appear literally in a text get their IDs. All rows are kept, including duplicates,
    and only ``text`` is read. Null or empty text yields no tokens. Texts and words are never truncated.
    """
    encoded_df = docs_df.withColumn(
        "token_ids", batch_udf(tokenizer.encoder, "binary", sanitize_text())
    )
    return encoded_df.withColumn("n_tokens", _count_packed_tokens(F.col("token_ids")))


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column.

    Special tokens are included in the output. If the tokenizer file has no decoder, tokens are joined with
    spaces. Null or empty IDs yield an empty string, and an ID outside the vocabulary range fails the job.
    """
    decode = tokenizer.decoder()
    return encoded_df.withColumn(
        "decoded",
        batch_udf(lambda: decode, "string", F.coalesce("token_ids", F.lit(b""))),
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one UDF, using one Python worker per task instead of two."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        encode = tokenizer.encoder()
        decode = tokenizer.decoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            packed_ids = encode(texts)
            return pa.StructArray.from_arrays(
                [packed_ids, decode(packed_ids)], ["packed", "decoded"]
            )

        return round_trip

    round_trip_df = docs_df.withColumn(
        "token_ids",
        batch_udf(make_batch_fn, "packed binary, decoded string", sanitize_text()),
    )
    packed_ids = F.col("token_ids.packed")
    decoded = F.col("token_ids.decoded")
    return round_trip_df.withColumns(
        {
            "token_ids": packed_ids,
            "n_tokens": _count_packed_tokens(packed_ids),
            "decoded": decoded,
        }
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    round_trip_df = encode_and_decode(read_corpus(spark, data_dir), default_tokenizer())
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip_df.select("doc_id", "n_tokens", *digests)
