"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.bpe import (
    DEFAULT_TOKENIZER,
    BpeTokenizer,
    decode_documents,
    encode_and_decode,
    encode_documents,
    run_bpe_round_trip,
)
from footfall.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_texts,
    read_rows,
    table,
    with_extra_columns,
)
from tests.support import assert_rows

SPACES = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
]
PIECES = [
    "the",
    "The",
    "'s",
    "'",
    "ll",
    "aaa",
    "!!",
    "12",
    "ΑΣ",
    "İ",
    "e",
    "\u0301",
    "à",
    "字",
    "\U0001f41f",
    "<|",
]


def get_tokenizer_path(file_name):
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    return BpeTokenizer(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def reference_round_trip(reference, text):
    token_ids = reference.encode(text or "", add_special_tokens=False).ids
    return np.array(token_ids, "<u4").tobytes(), reference.decode(
        token_ids, skip_special_tokens=False
    )


def assert_matches_reference(tokenizer_pair, texts, encode=None):
    tokenizer, reference = tokenizer_pair
    packed_ids = (encode or tokenizer.encoder())(pa.array(texts, pa.string()))
    results = zip(
        packed_ids.to_pylist(), tokenizer.decoder()(packed_ids).to_pylist(), strict=True
    )
    assert list(results) == [reference_round_trip(reference, text) for text in texts]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), max_size=20))
def test_round_trip_matches_reference_for_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_whitespace_and_special_tokens_match_reference_across_batches(both, memo_bytes):
    encode = both[0].encoder(memo_bytes)
    special_tokens = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    for seed in range(3):
        assert_matches_reference(
            both,
            generate_random_texts(seed, [*SPACES, *PIECES, *special_tokens]),
            encode,
        )


def test_latin_characters_match_reference_in_each_context(both):
    assert_matches_reference(
        both,
        [
            f"{char}a{char}B{char}{char}1{char}!{char}'s{char}"
            for char in map(chr, range(0x310))
        ],
    )


def test_very_long_words_are_merged_without_chunking(both):
    assert_matches_reference(
        both,
        [
            "a" * 100_001,
            "".join(random.Random(1).choices("etaoinsh", k=200_000)),
            "=-" * 50_000,
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_speculative_merging_matches_reference_for_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append([left, right])
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    model = {"type": "BPE", "vocab": vocab, "merges": merges}
    words = generate_random_texts(seed, tokens, longest=4 + seed)
    reference = Tokenizer.from_str(json.dumps({"model": model}))
    encoded = Vocabulary(model).encode_words([word.encode() for word in words])
    assert encoded == [reference_round_trip(reference, word)[0] for word in words]


def test_report_matches_reference_digests(spark, sample_extract):
    reference = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    expected = []
    for row in read_rows(sample_extract):
        packed_ids, decoded = reference_round_trip(reference, row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed_ids, decoded.encode())
        )
        expected.append((row["doc_id"], len(packed_ids) // 4, *digests))
    assert_rows(run_bpe_round_trip(spark, sample_extract), expected)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_handles_edge_case_rows_and_extra_columns(spark, both, texts):
    tokenizer, reference = both
    docs_df = table(spark, [(None, text, None, None, None) for text in texts])
    docs_df = with_extra_columns(docs_df, "token_ids", "n_tokens", "decoded", "packed")
    expected = [
        ("packed", len(ids) // 4, ids, text)
        for ids, text in (reference_round_trip(reference, text) for text in texts)
    ]
    for result_df in (
        decode_documents(encode_documents(docs_df, tokenizer), tokenizer),
        encode_and_decode(docs_df, tokenizer),
    ):
        assert_rows(
            result_df.select("packed", "n_tokens", "token_ids", "decoded"), expected
        )


def test_rejects_unsupported_models():
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "aa": 1, "aaa": 2},
        "merges": [["aa", "a"], ["a", "a"]],
    }
    with pytest.raises(ValueError, match="after those of its parts"):
        Vocabulary(model)
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(model | {"dropout": 0.1})
