"""Apply BPE merges to words, merging the lowest-ranked adjacent pair first and breaking ties left to right."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

NO_TOKEN = -1
NO_MERGE = np.iinfo(np.uint32).max
# Scanning for the minimum rank is quadratic in word length, so words longer than this many bytes use a heap.
SHORT_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. A merge's rank is its index in both ``pairs`` and ``results``."""

    pairs: pd.Index
    """Token id pairs, packed as ``left << 32 | right``."""
    results: np.ndarray

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each word ``symbols[offsets[i]:offsets[i + 1]]``, filling vacated slots with ``NO_TOKEN``."""
        merged = np.full(len(symbols), NO_TOKEN, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_THRESHOLD
        self._merge_short(symbols, starts[is_short], lengths[is_short], merged)
        ranks = (
            {}
            if is_short.all()
            else {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
        )
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            merged[start : start + length] = self._merge_long(
                symbols[start : start + length].tolist(), ranks
            )
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Unknown pairs get index -1, which wraps to ``NO_MERGE`` when cast to unsigned."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Apply merges using the rank-array method, vectorized over words with the same token count.

        Each word is a contiguous row with one column per boundary. ``tokens`` holds the token starting at that
        boundary and ``ranks`` the rank of merging it with the next; the last column is an end-of-word sentinel. Each
        iteration shrinks the rows by one column, then words of that length are added to the batch.
        """
        max_width = lengths.max(initial=0)
        word_starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 1), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            cols = np.arange(width + 1)
            new_starts = starts[lengths == width]
            new_tokens = np.full((len(new_starts), width + 1), NO_TOKEN, np.int32)
            new_tokens[:, :-1] = symbols[new_starts[:, None] + cols[:-1]]
            word_starts = np.concatenate([word_starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens, np.roll(new_tokens, -1, axis=1))]
            )

            # Find each word's lowest-ranked pair and write out words with no merges left.
            best_col = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_starts)), best_col]
            active = min_ranks != NO_MERGE
            merged[word_starts[~active, None] + cols[:-1]] = tokens[~active, :-1]

            # Remove the boundary between the two merged tokens.
            keep_mask = active[:, None] & (cols != best_col[:, None] + 1)
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            word_starts = word_starts[active]
            best_col = best_col[active]
            merged_ids = self.results[min_ranks[active]]

            # Update the ranks on both sides. For the first token, index -1 wraps to the sentinel, which never merges.
            rows = np.arange(len(word_starts))
            tokens[rows, best_col] = merged_ids
            ranks[rows, best_col - 1] = self._ranks(
                tokens[rows, best_col - 1], merged_ids
            )
            ranks[rows, best_col] = self._ranks(merged_ids, tokens[rows, best_col + 1])

    def _merge_long(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply merges to a single long word using a min-heap over a doubly linked list."""
        end = len(tokens)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int]] = []

        def pair_at(left: int) -> int:
            return (
                tokens[left] << 32 | tokens[next_idx[left]]
                if left >= 0 and next_idx[left] < end
                else NO_TOKEN
            )

        def push_candidate(left: int) -> None:
            if (pair := pair_at(left)) in ranks:
                heapq.heappush(heap, (ranks[pair], left, pair))

        for index in range(end):
            push_candidate(index)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if pair_at(left) == pair:
                right = next_idx[left]
                tokens[left], tokens[right] = int(self.results[rank]), NO_TOKEN
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return tokens
