"""Vectorized candidate filtering for an exact set-similarity join over lines.

Two sets can meet a Jaccard threshold only if they share one of their rarest tokens (prefix
filter), it occurs early enough in both (positional filter) and their sizes are similar (length
filter); see Xiao et al., WWW 2008. A parity bitmap per set also gives a lower bound on the number
of differing tokens (Sandes et al., Information Systems 2020). No filter produces false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    set_fingerprints,
    slice_by_weight,
)
from starmart.llm.words import WHITESPACE_TRANSLATION, TokenizedBatch

# Sets in tier n use bitmaps of 64 * 2**n bits. Each limit is the set size beyond which that tier's
# bitmaps can no longer distinguish unrelated sets.
_TIER_LIMITS = np.array([64, 165, 384, 843, 1792])
NUM_TIERS = len(_TIER_LIMITS) + 1

_PAIR_BATCH_SIZE = 1 << 16
_LINE_BITS = 24


def token_keys(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each token hash, used as the join key."""
    return (hashes >> 32).astype(np.uint32)


def size_tier(sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap tier for each set size."""
    return np.searchsorted(_TIER_LIMITS, sizes, "right")


def min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum size of a matching set, which is also the minimum required overlap."""
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def compute_line_signatures(
    texts: pa.Array, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return each non-blank line's text index, fingerprint, number, size, prefix and bitmap."""
    words = TokenizedBatch.of(texts, WHITESPACE_TRANSLATION)
    newlines = np.flatnonzero(words.data == ord("\n"))
    word_offsets = np.unique(
        np.append(np.searchsorted(words.starts, newlines), words.offsets)
    )
    text_ids = np.searchsorted(words.offsets, word_offsets[:-1], "right") - 1
    start_offsets = words.starts[word_offsets[:-1]], words.text_offsets[text_ids]
    lines_before = np.searchsorted(newlines, start_offsets)

    tokens, line_ids = _sort_tokens_by_frequency(
        words.hashes(), segment_ids(np.diff(word_offsets)), frequencies
    )
    offsets = np.searchsorted(line_ids, np.arange(len(word_offsets)))
    sizes = np.diff(offsets)
    prefix_sizes = sizes - min_match_size(sizes, threshold) + 1
    prefixes = token_keys(tokens[concat_ranges(offsets[:-1], prefix_sizes)])

    widths = 64 << size_tier(sizes)
    bit_offsets = sizes_to_offsets(widths)
    bit_indices = bit_offsets[line_ids] + (
        tokens.view(np.int64) & (widths - 1)[line_ids]
    )
    bit_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(bit_counts, bit_indices, np.uint8(1))
    return text_ids, set_fingerprints(tokens, offsets) | {
        "line": lines_before[0] - lines_before[1],
        "size": sizes,
        "prefix": to_binary_array(prefixes, sizes_to_offsets(prefix_sizes)),
        "bitmap": to_binary_array(np.packbits(bit_counts & 1), bit_offsets // 8),
    }


def _sort_tokens_by_frequency(
    hashes: np.ndarray, line_ids: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each line's tokens and sort them in the corpus-wide (frequency, key) order."""
    keys = token_keys(hashes)
    ranks = frequencies[keys % len(frequencies)].astype(np.uint64) << 32 | keys
    sort_keys = line_ids.view(np.uint64) << (64 - _LINE_BITS) | ranks
    order = np.argsort(sort_keys)
    is_distinct = run_start_mask(hashes[order], line_ids)
    has_key_collision = is_distinct.sum() != run_start_mask(sort_keys[order]).sum()
    if has_key_collision or line_ids.max(initial=0) >> _LINE_BITS:
        order = np.lexsort([hashes, ranks, line_ids])
        is_distinct = run_start_mask(hashes[order], line_ids)
    return hashes[order[is_distinct]], line_ids[is_distinct]


def fold_bitmaps(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, tier: int
) -> np.ndarray:
    """XOR-fold the bitmaps at ``starts``, each ``sizes`` words long, to an equal or lower tier."""
    rows = words[concat_ranges(starts, sizes)].reshape(-1, 1 << tier)
    return np.bitwise_xor.reduceat(rows, sizes_to_offsets(sizes >> tier)[:-1])


class Postings(NamedTuple):
    """Inverted index entries, one per prefix token of a line. ``asks`` marks the probe entries."""

    key: np.ndarray
    position: np.ndarray
    size: np.ndarray
    id: np.ndarray
    variant: np.ndarray
    line: np.ndarray
    asks: np.ndarray
    bitmap: np.ndarray

    def take(self, indices: np.ndarray) -> Postings:
        """Return the entries at ``indices``, in the given order."""
        return Postings(*(column[indices] for column in self))

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` entry sorts before ``right`` by (id, variant, line)."""
        is_before = self.line[left] < self.line[right]
        for column in (self.variant, self.id):
            is_before = (column[left] < column[right]) | (
                column[left] == column[right]
            ) & is_before
        return is_before


POSTING_TYPES = Postings(
    np.uint32, np.int32, np.int32, np.int64, np.int64, np.int32, bool, np.uint64
)


def find_earlier_candidates(
    postings: Postings, threshold: Fraction, scan_limit: int | None, top_k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (probe, earlier entry) pairs that pass all filters, and the truncated probes.

    Each probe scans at most ``scan_limit`` evenly spaced entries and keeps the ``top_k`` closest.
    A probe truncated by either limit must be retried unless one of its candidates matches.
    """
    sort_keys = postings.key.astype(np.uint64) << 32 | postings.size.astype(np.uint64)
    order = np.argsort(sort_keys)
    entries = postings.take(order)
    sort_keys = sort_keys[order]
    sizes, (numerator, denominator) = (
        entries.size.astype(np.int64),
        threshold.as_integer_ratio(),
    )

    # Positional filter: overlap cannot exceed the remaining tokens, which bounds the match's size.
    max_sizes = (sizes - entries.position) * (
        numerator + denominator
    ) // numerator - sizes
    probes = np.flatnonzero(entries.asks)
    size_range = np.stack(
        [min_match_size(sizes[probes], threshold), max_sizes[probes] + 1]
    )
    key_range = entries.key[probes].astype(np.uint64) << 32 | size_range.astype(
        np.uint64
    )
    start, stop = np.searchsorted(sort_keys, key_range)
    strides = (
        np.maximum(1, -((start - stop) // scan_limit))
        if scan_limit
        else np.ones(len(probes), int)
    )
    counts = np.maximum(0, -((start - stop) // strides))

    pairs = [np.zeros((2, 0), int)]
    truncated = [probes[strides > 1]]
    for batch in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        idx = segment_ids(counts[batch]) + batch.start
        probe, candidate = probes[idx], start[idx] + strides[idx] * concat_ranges(
            0, counts[batch]
        )
        hamming_dist = sum(
            np.bitwise_count(word[probe] ^ word[candidate]).astype(np.int32)
            for word in entries.bitmap.T
        )
        scaled_max_dist = (sizes[probe] + sizes[candidate]) * (denominator - numerator)
        selected = np.flatnonzero(
            (hamming_dist * (numerator + denominator) <= scaled_max_dist)
            & (probe != candidate)
        )
        selected = selected[sizes[probe[selected]] <= max_sizes[candidate[selected]]]
        selected = selected[entries.precedes(candidate[selected], probe[selected])]
        selected = selected[
            np.lexsort(
                [
                    entries.id[candidate[selected]],
                    hamming_dist[selected],
                    probe[selected],
                ]
            )
        ]
        probe, candidate = probe[selected], candidate[selected]
        rank = np.arange(len(probe)) - np.searchsorted(probe, probe)
        pairs.append(np.stack([probe, candidate])[:, rank < top_k])
        truncated.append(probe[rank == top_k])
    return *order[np.concatenate(pairs, axis=1)], order[np.concatenate(truncated)]
