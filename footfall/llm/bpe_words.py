"""Split text into words for BPE encoding, using the normalizer and pre-tokenizer of a ``tokenizer.json`` file."""

import json
import re
from collections.abc import Callable
from functools import partial

import regex
import tokenizers

# In byte-level tokens, printable bytes map to themselves and these bytes map to code points from U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CODE_POINT_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, start=0x100))
# Below the combining marks, all Unicode versions in use agree on casing and character classes, and NFC is a no-op.
_NON_LATIN_PATTERN = re.compile("[^\x00-\u024f]")


def original_bytes(token: str) -> bytes:
    """Decode a byte-level token or word to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _latin_steps(
    normalizers: list[dict], pre_tokenizers: list[dict]
) -> list[Callable] | None:
    """Return Python equivalents of the tokenizer's steps for Latin text, or ``None`` if any step is unsupported."""
    functions = []
    for step in normalizers:
        match step:
            case {"type": "NFC"}:
                pass
            case {"type": "Lowercase"}:
                functions.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": pattern}, "content": " "}:
                functions.append(partial(regex.compile(pattern).sub, " "))
            case _:
                return None
    match pre_tokenizers:
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"use_regex": False},
        ]:
            compiled = regex.compile(pattern)
            return None if compiled.groups else [*functions, compiled.findall]
    return None


class WordSplitter:
    """Split a chunk of text into words and the ids of any added tokens it contains.

    Normalization and pre-tokenization are delegated to the tokenizers library, so its Unicode tables apply. Only
    Latin text uses a fast path, when available. Raises ``ValueError`` if the tokenizer has unsupported options.
    """

    def __init__(self, description: dict):
        pre_tokenizers = _get_component_steps(
            description["pre_tokenizer"], "pretokenizers"
        )
        added_tokens = description["added_tokens"]
        if (
            not pre_tokenizers
            or pre_tokenizers[-1]["type"] != "ByteLevel"
            or pre_tokenizers[-1]["add_prefix_space"]
        ):
            raise ValueError(
                "only byte-level tokenizers that add no prefix space are supported"
            )
        unsupported = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            " " in token["content"] or any(map(token.get, unsupported))
            for token in added_tokens
        ):
            raise ValueError(
                f"added tokens may have no spaces and none of {', '.join(unsupported)}"
            )

        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(description))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._latin_steps = _latin_steps(
            _get_component_steps(description["normalizer"], "normalizers"),
            pre_tokenizers,
        )

    def __call__(self, chunk: bytes) -> list[bytes | int]:
        text = chunk.decode()
        if (
            self._latin_steps
            and not _NON_LATIN_PATTERN.search(text)
            and not self._added_token.search(text)
        ):
            for step in self._latin_steps:
                text = step(text)
            return list(map(str.encode, text))
        return [
            word
            for part in self._added_token.split(text)
            for word in self._by_library(part)
        ]

    def _by_library(self, part: str) -> list[bytes | int]:
        if part in self.added:
            return [self.added[part]]
        normalized = self._normalizer.normalize_str(part) if self._normalizer else part
        return [
            original_bytes(word)
            for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]
