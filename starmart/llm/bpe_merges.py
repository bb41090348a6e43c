"""Exact BPE merging: merge the lowest-ranked pair first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    KeyHashTable,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

# Vectorized merging is quadratic in word length, so words longer than this use a heap.
_GRID_BYTES = 96

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Merges(NamedTuple):
    """BPE merge table: token ID pairs in rank order, their merged IDs, and single-byte IDs."""

    pair_keys: np.ndarray
    pair_slots: np.ndarray
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray

    @classmethod
    def of(cls, model: Mapping) -> Merges:
        """Build the merge table from the ``model`` section of a tokenizer file."""
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        remapped = iter(range(0x100, 0x200))
        chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(remapped))
            for byte in range(256)
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.uint64
        )
        return cls(
            *KeyHashTable.of(keys),
            np.array([vocab[left + right] for left, right in pairs], np.uint64),
            np.array([vocab[char] for char in chars], np.uint64),
            np.array([vocab[char + suffix] for char in chars], np.uint64),
        )

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        starts, sizes = offsets[:-1], np.diff(offsets)
        long_words = np.flatnonzero(sizes > _GRID_BYTES)
        self._merge_short(symbols, starts, sizes)
        if len(long_words):
            ranks = {key: rank for rank, key in enumerate(self.pair_keys.tolist())}
            for word_index in long_words:
                word_symbols = symbols[starts[word_index] : offsets[word_index + 1]]
                merged = self._merge_long(word_symbols.tolist(), ranks)
                word_symbols[: len(merged)], sizes[word_index] = merged, len(merged)
        return to_list_array(
            symbols[concat_ranges(starts, sizes)].astype(np.int32),
            sizes_to_offsets(sizes),
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in place, using a grid of equal-length words that shrinks one column per merge."""
        table = KeyHashTable(self.pair_keys, self.pair_slots)
        max_width = sizes[sizes <= _GRID_BYTES].max(initial=1)
        words = np.zeros(0, np.int64)
        grid = np.zeros((0, max_width), np.uint64)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(sizes == width)
            words = np.concatenate([words, new_words])
            grid = np.concatenate([grid, symbols[starts[new_words, None] + columns]])
            ranks = table.find((grid[:, :-1] << 32 | grid[:, 1:]).ravel()).reshape(
                -1, width - 1
            )
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            best_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(best_pos)), best_pos]

            done = best_rank < 0
            symbols[starts[words[done], None] + columns], sizes[words[done]] = (
                grid[done],
                width,
            )
            words = words[~done]
            grid = grid[~done]
            best_pos = best_pos[~done]
            grid[np.arange(len(best_pos)), best_pos] = self.merged_ids[best_rank[~done]]
            grid = grid[columns != best_pos[:, None] + 1].reshape(-1, width - 1)
        symbols[starts[words]], sizes[words] = grid[:, 0], 1

    def _merge_long(
        self, symbols: list[int | None], ranks: Mapping[int, int]
    ) -> list[int]:
        """Merge one word using a linked list of symbols and a min-heap of candidate pairs."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = [
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != get_pair_rank(left):
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged_ids[rank]), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], left):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]
