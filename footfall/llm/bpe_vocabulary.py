"""Array-backed byte-level BPE vocabulary that encodes words by speculation and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of
its own text. A cheap greedy longest-match tokenization can therefore be verified pairwise, vectorized across
all words. Only words with an invalid pair fall back to iterative merging.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from footfall.llm.batches import sizes_to_offsets, run_start_mask
from footfall.llm.bpe_words import original_bytes

_NO_MERGE = np.iinfo(np.int32).max
# Words up to this length are merged in a vectorized batch; longer words are merged individually using a heap.
_SHORT_WORD_BYTES = 64


class _PairHashTable:
    """Linear-probing hash table that maps pairs of small integers to integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(2**self._bits + len(entries) + 1, -1)
        self._values = np.full(len(self._keys), default, np.int32)
        keys = np.array([first << 32 | second for first, second in entries], np.int64)
        for key, slot, value in zip(
            keys.tolist(), self._slots(keys).tolist(), entries.values(), strict=True
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        pending = np.arange(len(keys))
        while len(pending := pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
        return self._values[slots]


class Vocabulary:
    """BPE vocabulary built from the ``model`` section of a tokenizer file.

    Raises ``ValueError`` unless the model is a BPE in which each merged token is produced by exactly one merge,
    ranked after the merges that produce its parts.
    """

    def __init__(self, model: dict):
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(
                f"only BPE models without {', '.join(unsupported)} are supported"
            )
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        self._ranks = _PairHashTable(
            {(a, b): rank for rank, (a, b, _) in enumerate(self._merges.tolist())},
            _NO_MERGE,
        )

        # Indexed by token id: the rank of the merge that produces the token (-1 if none) and its left and right parts.
        left, right, merged = self._merges.T
        self._born, self._left, self._right = np.full(
            (3, max(ids.values()) + 1), -1, np.int32
        )
        self._born[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        is_after_parts = self._born[merged] > np.maximum(
            self._born[left], self._born[right]
        )
        if len(set(merged.tolist())) < len(merged) or not is_after_parts.all():
            raise ValueError(
                "every token must have one merge, which comes after those of its parts"
            )

        # Indexed by byte value: the word-internal and end-of-word base token ids.
        alphabet = [token for token in ids if len(token) == 1]
        self._letters = np.zeros((256, 2), np.int32)
        self._letters[list(original_bytes("".join(alphabet)))] = [
            (ids[char], ids[char + suffix]) for char in alphabet
        ]
        self._children, self._token_at = self._trie()

    def _trie(self) -> tuple[_PairHashTable, np.ndarray]:
        """Build a token trie and return its edges and the token at each node.

        Includes only tokens that encode to themselves, since no others can appear in a valid encoding.
        """
        left, right, _ = self._merges.T
        is_reachable = self.compatible(left, right, before=np.arange(len(left)))
        paths = {
            base_token: (base_token,) for base_token in self._letters.ravel().tolist()
        }
        for a, b, token in self._merges[is_reachable].tolist():
            if a in paths and b in paths:
                paths[token] = paths[a] + paths[b]
        edges, terminals = {}, {}
        for token, path in paths.items():
            node = 0
            for base_token in path:
                node = edges.setdefault((node, base_token), len(edges) + 1)
            terminals[node] = token
        return _PairHashTable(edges, -1), np.array(
            [terminals.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge with rank < ``before``.

        Undoes the merges adjacent to the boundary in reverse rank order. A pair is incompatible if its two
        boundary tokens could have merged before the merge just undone. On equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        limit = before
        while len(pending):
            crosses_boundary = self._ranks.get(left, right) < limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            left_is_later = left_rank > right_rank
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            limit = np.where(left_is_later, left_rank, right_rank + 1)[active]
            left = np.where(left_is_later, self._right[left], left)[active]
            right = np.where(left_is_later, right, self._left[right])[active]
        return is_compatible

    def _speculate(
        self, base_tokens: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and their start offsets. Matches never cross a word boundary."""
        longest, ends = np.zeros((2, len(base_tokens)), int)
        starts = np.arange(len(base_tokens))
        pos = np.arange(len(base_tokens))
        nodes = np.zeros(len(base_tokens), int)
        while len(starts):
            nodes = self._children.get(nodes, base_tokens[pos])
            is_token = (nodes >= 0) & (self._token_at[nodes] >= 0)
            longest[starts[is_token]], ends[starts[is_token]] = (
                self._token_at[nodes[is_token]],
                pos[is_token] + 1,
            )
            active = (nodes >= 0) & ~is_word_end[pos]
            starts = starts[active]
            pos = pos[active] + 1
            nodes = nodes[active]
        token_starts = []
        start = 0
        next_starts = ends.tolist()
        while start < len(next_starts):
            token_starts.append(start)
            start = next_starts[start]
        return longest[token_starts], np.array(token_starts, int)

    def _merge_together(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE on a batch of words, applying each word's lowest-rank merge per iteration.

        Returns a list of ``(tokens, word_ids)`` array pairs.
        """
        ranks = self._ranks.get(tokens, np.roll(tokens, -1))
        ranks[np.roll(run_start_mask(word_ids), -1)] = _NO_MERGE
        finished = []
        while len(tokens):
            is_start = run_start_mask(word_ids)
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)),
                np.flatnonzero(is_start),
            )
            can_merge = best >> 32 < _NO_MERGE
            active = can_merge[is_start.cumsum() - 1]
            pos = best[can_merge] & 0xFFFFFFFF
            finished.append((tokens[~active], word_ids[~active]))
            tokens[pos], active[pos + 1] = self._merges[ranks[pos], 2], False
            next_pos = (pos + 2) % len(tokens)
            ranks[pos] = np.where(
                is_start[next_pos],
                _NO_MERGE,
                self._ranks.get(tokens[pos], tokens[next_pos]),
            )
            ranks[pos - 1] = np.where(
                is_start[pos], _NO_MERGE, self._ranks.get(tokens[pos - 1], tokens[pos])
            )
            tokens = tokens[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
        return finished

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (a, b): (rank, merged)
            for rank, (a, b, merged) in enumerate(self._merges.tolist())
        }

    def _merge_alone(self, base_tokens: list[int]) -> list[int]:
        """Run exact BPE on a single word in O(n log n) time."""
        rules, tokens = self._rules, [*base_tokens, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(base_tokens))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((tokens[pos], tokens[right_pos])) is not rule:
                continue
            tokens[pos], tokens[right_pos] = rule[1], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if rule := rules.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (rule, left))
        return [token for token in tokens if token is not None]

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode non-empty, pre-tokenized words, returning each word's token ids packed as little-endian uint32."""
        sizes = np.fromiter(map(len, words), int)
        offsets = sizes_to_offsets(sizes)
        word_ids = np.repeat(np.arange(len(words)), sizes)
        is_word_end = np.roll(run_start_mask(word_ids), -1)
        base_tokens = self._letters[
            np.frombuffer(b"".join(words), np.uint8), is_word_end.astype(int)
        ]

        candidates, starts = self._speculate(base_tokens, is_word_end)
        pair_idx = np.flatnonzero(~is_word_end[starts[1:] - 1])
        failed = np.zeros(len(words), bool)
        failed[
            word_ids[
                starts[
                    pair_idx[
                        ~self.compatible(candidates[pair_idx], candidates[pair_idx + 1])
                    ]
                ]
            ]
        ] = True

        is_verified = ~failed[word_ids[starts]]
        in_batch = (failed & (sizes <= _SHORT_WORD_BYTES))[word_ids]
        parts = [(candidates[is_verified], word_ids[starts[is_verified]])]
        parts += self._merge_together(base_tokens[in_batch], word_ids[in_batch])
        for word_id in np.flatnonzero(failed & (sizes > _SHORT_WORD_BYTES)):
            merged = self._merge_alone(
                base_tokens[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            parts.append((np.array(merged), np.full(len(merged), word_id)))

        tokens, token_word_ids = map(np.concatenate, zip(*parts, strict=True))
        packed = (
            tokens[np.argsort(token_word_ids, kind="stable")].astype("<u4").tobytes()
        )
        return [
            packed[start:end]
            for start, end in pairwise(
                (4 * sizes_to_offsets(np.bincount(token_word_ids))).tolist()
            )
        ]
