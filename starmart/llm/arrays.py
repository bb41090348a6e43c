"""NumPy idioms for work inside a task: ragged arrays, hashing and small graphs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, it and the next seven as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these sizes start, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, joined into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the maximal runs of true flags within each segment."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[offsets] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, 0 for an empty one. Unsigned sums wrap around."""
    filled = offsets[1:] > offsets[:-1]
    filled_sums = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), filled_sums.dtype)
    sums[filled] = filled_sums
    return sums


def set_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """128 bits that identify each segment of distinct hashes, whatever their order."""
    return {
        "print_high": segment_sums(hashes, offsets).view(np.int64),
        "print_low": segment_sums(mix64(hashes), offsets).view(np.int64),
    }


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``, or hold one heavier element."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def component_labels(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the lowest node that the links ``left``-``right`` lead to."""
    roots = np.arange(count)
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One Arrow list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of each segment of rows, as one Arrow binary value per segment."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values[:1].nbytes, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class KeyHashTable(NamedTuple):
    """Looks up many unsigned 64-bit keys at once, in two arrays that can be memory-mapped."""

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyHashTable:
        """Index distinct keys by linear probing."""
        homes = _home_slots(keys, len(keys))
        order = np.argsort(homes, kind="stable")
        steps = np.arange(len(keys))
        slots = np.full((1 << _slot_bits(len(keys))) + len(keys) + 1, -1, np.int32)
        slots[np.maximum.accumulate(homes[order] - steps) + steps] = order
        return cls(keys, slots)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key in ``keys``, or -1."""
        if not len(self.keys):
            return np.full(len(wanted), -1)
        slots = _home_slots(wanted, len(self.keys))
        found = self.slots[slots].astype(np.int64)
        pending = np.flatnonzero((found >= 0) & (self.keys[found] != wanted))
        while len(pending):
            slots[pending] += 1
            found[pending] = tried = self.slots[slots[pending]]
            pending = pending[(tried >= 0) & (self.keys[tried] != wanted[pending])]
        return found


def _slot_bits(key_count: int) -> int:
    return key_count.bit_length() + 2


def _home_slots(keys: np.ndarray, key_count: int) -> np.ndarray:
    return ((keys * _FIRST_MULTIPLIER) >> (64 - _slot_bits(key_count))).view(np.int64)
