"""Vectorized word tokenization and hashing over the UTF-8 bytes of text batches."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Tables for splitting on ASCII whitespace or on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of tokenized texts. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i+1]``.

    ``starts`` and ``ends`` are word boundaries in ``data``, which holds the concatenated original
    texts starting at ``text_offsets``. ``folded`` is ``data`` with case and separators normalized.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedBatch:
        """Tokenize texts using ``WHITESPACE_TRANSLATION`` or ``PUNCTUATION_TRANSLATION``.

        A null text has no words.
        """
        data, text_offsets = flatten_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        starts, ends = find_true_runs(normalized != _SPACE, text_offsets)
        return cls(
            data,
            text_offsets,
            normalized,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each normalized word, or of its first ``stem_bytes`` bytes."""
        windows = sliding_uint64(self.folded)
        sizes = self.ends - self.starts
        sizes = sizes if stem_bytes is None else np.minimum(sizes, stem_bytes)
        sums = (
            _leading_bytes(windows[self.starts], sizes)
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )

        long_word_indices = np.flatnonzero(sizes > 8)
        chunk_counts = (sizes[long_word_indices] - 1) >> 3
        word_indices = np.repeat(long_word_indices, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        tails = _leading_bytes(
            windows[self.starts[word_indices] + chunk_offsets],
            sizes[word_indices] - chunk_offsets,
        )
        tails = mix64(tails + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        sums[long_word_indices] += np.add.reduceat(
            tails, sizes_to_offsets(chunk_counts)[:-1]
        )
        return mix64(sums)


def _leading_bytes(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return windows << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)


def sort_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes sorted within each text and a mask of first occurrences per text."""
    sorted_hashes = hashes.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_hashes[start:stop].sort()
    is_first = run_start_mask(sorted_hashes)
    is_first[offsets[offsets < len(sorted_hashes)]] = True
    return sorted_hashes, is_first


def deduplicate_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, with updated per-text offsets."""
    sorted_hashes, is_first = sort_hashes_per_text(hashes, offsets)
    unique_indices = np.flatnonzero(is_first)
    return sorted_hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]
