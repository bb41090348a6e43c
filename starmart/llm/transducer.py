"""A minimal acyclic transducer from words to token IDs (Mihov and Maurel, CIAA 2000).

Words share prefixes as in a trie. IDs are emitted as soon as the input prefix determines them, so
equivalent states can be merged and words share suffixes as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os.path import commonprefix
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

# An arc label is either a byte or this sentinel, which leads to the single final state.
_END_OF_WORD = 256
_NUM_LABELS = 257
_FINAL_STATE = 0


class _Arc(NamedTuple):
    label: int
    output: tuple[int, ...]
    target: int


class Transducer(NamedTuple):
    """Finite-state transducer with arcs keyed by state and label in flat, memory-mappable arrays."""

    arc_keys: np.ndarray
    arc_slots: np.ndarray
    arc_targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Transducer:
        """Build a transducer from distinct words and their token IDs."""
        keys, targets, sizes, outputs = [], [], [], []
        for state, arcs in enumerate(_build_minimal_states(sorted(entries))):
            for arc in arcs:
                keys.append(state * _NUM_LABELS + arc.label)
                targets.append(arc.target)
                sizes.append(len(arc.output))
                outputs += arc.output
        return cls(
            *KeyHashTable.of(np.array(keys, np.uint64)),
            np.array(targets, np.uint32),
            sizes_to_offsets(np.array(sizes, np.int64)),
            np.array(outputs, np.int32),
        )

    @property
    def start_state(self) -> int:
        """The start state ID, which is the highest because states are numbered when finalized."""
        return (
            int(self.arc_keys[-1]) // _NUM_LABELS
            if len(self.arc_keys)
            else _FINAL_STATE
        )

    def translate(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, or an empty list for an out-of-vocabulary word."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.uint16), offsets[1:], _END_OF_WORD)
        arc_table = KeyHashTable(self.arc_keys, self.arc_slots)
        starts = offsets + np.arange(len(offsets))
        traversed_arcs = np.full(len(labels), -1)

        positions = starts[:-1]
        states = np.full(len(words), self.start_state, np.uint32)
        while len(positions):
            arcs = arc_table.find(
                states.astype(np.uint64) * _NUM_LABELS + labels[positions]
            )
            traversed_arcs[positions] = arcs
            positions = positions[arcs >= 0]
            states = self.arc_targets[arcs[arcs >= 0]]
            positions = positions[states != _FINAL_STATE] + 1
            states = states[states != _FINAL_STATE]

        path_sizes = np.where(traversed_arcs[starts[1:] - 1] >= 0, np.diff(starts), 0)
        paths = traversed_arcs[concat_ranges(starts[:-1], path_sizes)]
        output_starts = self.output_offsets[paths]
        output_sizes = self.output_offsets[paths + 1] - output_starts
        token_ids = self.outputs[concat_ranges(output_starts, output_sizes)]
        return to_list_array(
            token_ids, sizes_to_offsets(output_sizes)[sizes_to_offsets(path_sizes)]
        )


def _build_minimal_states(
    entries: list[tuple[bytes, Sequence[int]]],
) -> list[Sequence[_Arc]]:
    """Return the outgoing arcs of each state. ``entries`` must be sorted by word, ascending.

    ``path`` holds the unfinalized states along the most recent word. Their arcs carry the full
    output from the start of the word. Finalizing a state pushes the common prefix of its outputs
    onto the arc from its parent.
    """
    state_ids: dict[tuple[_Arc, ...], int] = {(): _FINAL_STATE}
    path: list[list[_Arc]] = [[]]

    def finalize_suffix(word: bytes, prefix_length: int) -> None:
        for label in reversed(word[prefix_length:]):
            arcs = path.pop()
            common_output = commonprefix([arc.output for arc in arcs])
            state_key = tuple(
                _Arc(arc.label, arc.output[len(common_output) :], arc.target)
                for arc in arcs
            )
            path[-1].append(
                _Arc(
                    label,
                    common_output,
                    state_ids.setdefault(state_key, len(state_ids)),
                )
            )

    previous_word = b""
    for word, token_ids in entries:
        finalize_suffix(previous_word, len(commonprefix([previous_word, word])))
        path += [[] for _ in range(len(word) + 1 - len(path))]
        path[-1].append(_Arc(_END_OF_WORD, tuple(token_ids), _FINAL_STATE))
        previous_word = word
    finalize_suffix(previous_word, 0)
    return [*state_ids, path[0]]
