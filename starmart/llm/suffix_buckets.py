"""NumPy kernels for suffix-array deduplication: initial q-gram bucketing and bucket refinement."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

# A sort key packs two bucket pointers and a position into 64 bits.
_POSITION_BITS = 21
MAX_REFINED_BYTES = 1 << _POSITION_BITS

# Number of text bytes packed alongside the position in the initial sort key.
_INITIAL_DEPTH = (64 - _POSITION_BITS) // 8

_HASH_BATCH_SIZE = 1 << 14


class Runs(NamedTuple):
    """Runs of ``count`` consecutive windows in one ``bucket``, from byte ``start`` of ``text``.

    ``grams`` is the number of minimizer occurrences selected by the run's windows. If it is 1, the
    windows are all distinct, because each contains the minimizer at a different offset.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    bucket: np.ndarray
    grams: np.ndarray


def bucket_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram_size: int
) -> Runs:
    """Bucket each ``length``-byte window by its minimizer, the q-gram with the lowest hash.

    The bucket depends only on the window's content, so identical windows share a bucket. Adjacent
    windows usually share a minimizer and are run-length encoded. A run spans fewer than
    ``3 * length`` bytes.
    """
    boundary_chunks = [np.zeros(0, np.int64)]
    bucket_chunks = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        overlap = min(start, 1)
        hashes = _gram_hashes(
            data[start - overlap : start + _HASH_BATCH_SIZE + length - 1], gram_size
        )
        minimizers = hashes
        for step in _doubling_steps(1, length - gram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = run_start_mask(minimizers)
        run_starts[1:] |= hashes[: len(minimizers) - 1] == minimizers[:-1]
        run_starts = np.flatnonzero(run_starts)[overlap:]
        boundary_chunks.append(run_starts + start - overlap)
        bucket_chunks.append(minimizers[run_starts])
    bounds = np.concatenate([*boundary_chunks, [len(data)]])

    first_window = offsets[:-1]
    stop = offsets[1:] - length + 1
    first_run = np.searchsorted(bounds, first_window, "right") - 1
    run_counts = np.where(
        stop > first_window, np.searchsorted(bounds, stop) - first_run, 0
    )
    run_ids = concat_ranges(first_run, run_counts)
    text_ids = segment_ids(run_counts)
    starts = np.maximum(bounds[run_ids], first_window[text_ids])
    counts = np.minimum(bounds[run_ids + 1], stop[text_ids]) - starts
    bucket_ids = mix64(np.concatenate(bucket_chunks)[run_ids]).view(np.int64)
    starts -= first_window[text_ids]

    # Merge adjacent runs in the same bucket; periodic text would otherwise emit one run per period.
    first_idx = np.flatnonzero(run_start_mask(text_ids, bucket_ids, starts // length))
    counts = np.add.reduceat(counts, first_idx)
    gram_counts = np.diff(first_idx, append=len(text_ids))
    return Runs(
        text_ids[first_idx],
        starts[first_idx],
        counts,
        bucket_ids[first_idx],
        gram_counts,
    )


def find_repeat_positions(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of ``length``-byte windows that duplicate an earlier window.

    Uses bucket-pointer refinement (Schürmann and Stoye, ALENEX 2005) up to depth ``length``.
    Suffixes are first bucketed by prefix. Each bucket is then split by sorting on the bucket
    pointers at a later offset; since those were also just refined, each pass doubles the depth.
    Singleton buckets are skipped in later passes. Windows never cross text boundaries.
    """
    if len(data) > MAX_REFINED_BYTES:
        raise ValueError(f"At most {MAX_REFINED_BYTES} bytes can be refined at once")
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)

    def refine(suffixes: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
        sorted_keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = sorted_keys & (MAX_REFINED_BYTES - 1)
        is_bucket_start = run_start_mask(sorted_keys >> _POSITION_BITS)
        if depth == length:
            return suffixes[~is_bucket_start]
        pointers[suffixes] = suffixes[is_bucket_start][np.cumsum(is_bucket_start) - 1]
        offset = min(depth, length - depth)
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        candidates = suffixes[
            ~is_singleton & (suffix_lengths[suffixes] >= depth + offset)
        ]
        keys = pointers[candidates] << _POSITION_BITS | pointers[candidates + offset]
        return refine(candidates, keys, depth + offset)

    depth = min(_INITIAL_DEPTH, length)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    prefixes = sliding_uint64(data)[suffixes].view(np.int64) & (256**depth - 1)
    return refine(suffixes, prefixes, depth)


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    width = min(gram_size, 8)
    hashes = mix64(sliding_uint64(data)[: len(data) - width + 1] << (64 - 8 * width))
    for step in _doubling_steps(width, gram_size):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step)) + hashes[step:]
        )
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the increments that grow ``width`` to ``target_width``, at most doubling each time."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
