"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest-match tokenization is cheap and often agrees with BPE. A token sequence is the correct
encoding if and only if every adjacent pair is compatible: running BPE on just their bytes yields the
same two tokens (Berglund and van der Merwe, 2023). All pairs are checked at once, and only words with
an incompatible pair fall back to step-by-step merging.

Token IDs in this module follow creation order. The 256 byte tokens come first, and merge `i` creates
token `256 + i`. A lower ID therefore always means a higher merge priority.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from halfstar.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
)

N_BYTES = 256

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging takes one iteration per merge, which is too slow for words longer than this.
_SHORT_WORD_BYTES = 64


class _PairTable:
    """A vectorized lookup table keyed by pairs of integers."""

    def __init__(self, pairs: np.ndarray, first_value: int) -> None:
        self.index = pd.Index(pairs[:, 0] << 32 | pairs[:, 1])
        self.values = np.append(first_value + np.arange(len(pairs)), _NO_MERGE)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or `_NO_MERGE` if the pair is missing."""
        return self.values[self.index.get_indexer(left << 32 | right)]


@dataclass(frozen=True)
class EncodedWords:
    """Concatenated `tokens`, per-word `offsets`, and whether each word needed the exact fallback (`was_merged`)."""

    tokens: np.ndarray
    offsets: np.ndarray
    was_merged: np.ndarray


class Merges:
    """An ordered list of BPE merge rules, each a pair of earlier tokens."""

    def __init__(self, pairs: Sequence[tuple[int, int]]) -> None:
        self.spellings = [bytes([byte]) for byte in range(N_BYTES)]
        for left, right in pairs:
            self.spellings.append(self.spellings[left] + self.spellings[right])
        self._parts = np.array(
            [*((byte, byte) for byte in range(N_BYTES)), *pairs], np.int64
        )
        self._merged = _PairTable(self._parts[N_BYTES:], N_BYTES)

        # Build a trie with one node for each prefix of a token that BPE can actually produce.
        reachable = {self.spellings[token]: token for token in self._reachable_tokens()}
        prefixes = dict.fromkeys(
            token_bytes[:end]
            for token_bytes in reachable
            for end in range(1, len(token_bytes) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = [
            (nodes[prefix[:-1]], prefix[-1]) for prefix in prefixes if len(prefix) > 1
        ]
        self._children = _PairTable(np.array(edges, np.int64).reshape(-1, 2), N_BYTES)
        self._token_at_node = np.array(
            [reachable.get(prefix, _NO_MERGE) for prefix in prefixes]
        )
        self._lengths = np.array([len(token_bytes) for token_bytes in self.spellings])

    def _reachable_tokens(self) -> list[int]:
        """Return the tokens whose bytes encode to the token itself. An earlier merge always preempts the others."""
        left, right = self._parts[N_BYTES:].T
        is_reachable = [True] * N_BYTES
        is_compatible = self.compatible(
            left, right, before=N_BYTES + np.arange(len(left))
        )
        for left_id, right_id, is_valid in zip(
            left.tolist(), right.tolist(), is_compatible.tolist(), strict=True
        ):
            is_reachable.append(
                is_valid and is_reachable[left_id] and is_reachable[right_id]
            )
        return np.flatnonzero(is_reachable).tolist()

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Check for each token pair that no merge (optionally, none ranked below `before`) crosses its boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the subtokens at the
        boundary must not have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), dtype=bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self._merged.get(left, right) < before
            is_compatible[active[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.maximum(left, right) >= N_BYTES)
            active = active[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return is_compatible

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that matches at each start without running past the corresponding end."""
        tokens = data[starts].astype(np.int64)
        active = np.arange(len(starts))
        nodes = tokens
        depth = 1
        while len(active):
            in_bounds = starts[active] + depth < ends[active]
            active = active[in_bounds]
            nodes = self._children.get(nodes[in_bounds], data[starts[active] + depth])
            active = active[nodes != _NO_MERGE]
            nodes = nodes[nodes != _NO_MERGE]
            matches = self._token_at_node[nodes]
            tokens[active[matches != _NO_MERGE]] = matches[matches != _NO_MERGE]
            depth += 1
        return tokens

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize words by greedy longest match, returning the token that starts at each byte or `_NO_MERGE`."""
        token_at = np.full(len(data), _NO_MERGE, np.int64)
        is_short = np.diff(offsets) <= _SHORT_WORD_BYTES
        starts = offsets[:-1][is_short]
        ends = offsets[1:][is_short]
        while len(starts):
            token_at[starts] = tokens = self._longest_tokens(data, starts, ends)
            starts = starts + self._lengths[tokens]
            starts, ends = starts[starts < ends], ends[starts < ends]

        # Long words would need one iteration per token, so match at every byte at once and then scan the matches.
        starts = offsets[:-1][~is_short]
        lengths = np.diff(offsets)[~is_short]
        positions = concat_ranges(starts, lengths)
        tokens = self._longest_tokens(
            data, positions, np.repeat(starts + lengths, lengths)
        )
        token_lengths = self._lengths[tokens].tolist()
        selected = []
        pos = 0
        while pos < len(token_lengths):
            selected.append(pos)
            pos += token_lengths[pos]
        token_at[positions[selected]] = tokens[selected]
        return token_at

    def _merge_side_by_side(
        self, token_at: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Run vectorized BPE in place, applying each word's highest-priority merge in every iteration."""
        positions = concat_ranges(starts, lengths)
        word_ids = lengths_to_segment_ids(lengths)
        ranks = np.full(len(positions), _NO_MERGE)
        changed = np.arange(len(positions))
        while len(positions):
            ranks[changed] = _NO_MERGE
            changed = changed[(changed >= 0) & (changed + 1 < len(positions))]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed] = self._merged.get(
                token_at[positions[changed]], token_at[positions[changed + 1]]
            )

            word_starts = np.flatnonzero(is_run_start(word_ids))
            merged, left_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), word_starts),
                2**32,
            )
            is_active = np.repeat(
                merged != _NO_MERGE, np.diff(word_starts, append=len(word_ids))
            )
            merged, left_idx = (
                merged[merged != _NO_MERGE],
                left_idx[merged != _NO_MERGE],
            )
            token_at[positions[left_idx]], token_at[positions[left_idx + 1]] = (
                merged,
                _NO_MERGE,
            )
            is_active[left_idx + 1] = False
            left_idx = np.cumsum(is_active)[left_idx] - 1
            positions = positions[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            changed = np.concatenate([left_idx - 1, left_idx])

    def _merge_with_heap(
        self, word: np.ndarray, pair_to_token: dict[tuple[int, int], int]
    ) -> list[int]:
        """Run BPE on one word of n bytes in O(n log n) time. Bytes that do not start a token get `_NO_MERGE`."""
        tokens = [*word.tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(tokens)))
        heap = [
            (pair_to_token[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in pair_to_token
        ]
        heapify(heap)
        while heap:
            token, pos = heappop(heap)
            right = next_pos[pos]
            if pair_to_token.get((tokens[pos], tokens[right])) != token:
                continue
            tokens[pos], tokens[right] = token, _NO_MERGE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (pair := (tokens[left], tokens[next_pos[left]]))
                    in pair_to_token
                ):
                    heappush(heap, (pair_to_token[pair], left))
        return tokens[:-1]

    def _merge_exactly(
        self,
        token_at: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        positions = concat_ranges(starts, lengths)
        is_short = lengths <= _SHORT_WORD_BYTES
        token_at[positions] = data[positions]
        self._merge_side_by_side(token_at, starts[is_short], lengths[is_short])
        if not is_short.all():
            pair_to_token = {
                tuple(pair): token
                for token, pair in enumerate(self._parts[N_BYTES:].tolist(), N_BYTES)
            }
            for start, end in zip(
                starts[~is_short], (starts + lengths)[~is_short], strict=True
            ):
                token_at[start:end] = self._merge_with_heap(
                    data[start:end], pair_to_token
                )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        """Encode the words in `data` delimited by consecutive `offsets`. Words must be non-empty."""
        lengths = np.diff(offsets)
        token_at = self.propose(data, offsets)
        positions = np.flatnonzero(token_at != _NO_MERGE)
        tokens = token_at[positions]
        word_ids = lengths_to_segment_ids(lengths)[positions]
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        needs_fallback = np.zeros(len(lengths), dtype=bool)
        needs_fallback[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        self._merge_exactly(
            token_at, data, offsets[:-1][needs_fallback], lengths[needs_fallback]
        )
        is_token_start = token_at != _NO_MERGE
        return EncodedWords(
            token_at[is_token_start],
            lengths_to_offsets(is_token_start)[offsets],
            needs_fallback,
        )
