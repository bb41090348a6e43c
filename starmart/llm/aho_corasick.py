"""An Aho-Corasick automaton (CACM 1975) over word hashes, stored in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyHashTable,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

_ROOT = 0

# Texts are split into lanes of this many words for vectorized scanning.
_LANE_WORDS = 64


class Automaton(NamedTuple):
    """A pattern trie with failure links. Edge ``n`` leads to state ``n + 1``.

    ``report`` maps each state to the nearest accepting state on its failure chain, including itself.
    A state accepts ``patterns[pattern_offsets[state]:pattern_offsets[state + 1]]``.
    """

    edge_keys: np.ndarray
    edge_slots: np.ndarray
    depth: np.ndarray
    failure: np.ndarray
    report: np.ndarray
    pattern_offsets: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Automaton:
        """Build breadth-first from the non-empty patterns ``symbols[start:start + size]``."""
        end_states = np.zeros(len(starts), np.int64)
        levels = []
        keys = [np.zeros(0, np.uint64)]
        state_count = 1
        for level in range(sizes.max(initial=0)):
            active = np.flatnonzero(sizes > level)
            parents = end_states[active]
            labels = symbols[starts[active] + level]
            edges, first_indices, edge_ids = np.unique(
                _edge_keys(parents, labels), return_index=True, return_inverse=True
            )
            end_states[active] = state_count + edge_ids
            levels.append((state_count, parents[first_indices].astype(np.int32)))
            keys.append(edges)
            state_count += len(edges)

        # Indexing the edges uses the most memory, so do it before allocating the state arrays.
        keys = np.concatenate(keys)
        table = KeyHashTable.of(keys)
        pattern_ids = np.argsort(end_states)
        match_counts = np.bincount(end_states, minlength=state_count)
        depth, failure, report = np.zeros((3, state_count), np.int32)
        automaton = cls(
            *table, depth, failure, report, sizes_to_offsets(match_counts), pattern_ids
        )
        for level, (first_state, parents) in enumerate(levels):
            states = first_state + np.arange(len(parents))
            labels = keys[states - 1] - _edge_keys(parents, np.uint64(0))
            depth[states] = level + 1
            failure[states] = (
                automaton._step(failure[parents], labels) if level else _ROOT
            )
            report[states] = np.where(
                match_counts[states] > 0, states, report[failure[states]]
            )
        return automaton

    def scan(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-symbol position and accepting state of every match within each text."""
        accepting_states = self.report[self._states(symbols, offsets)]
        positions = [np.flatnonzero(accepting_states)]
        states = [accepting_states[positions[0]]]
        while len(states[-1]):
            suffix_states = self.report[self.failure[states[-1]]]
            positions.append(positions[-1][suffix_states != _ROOT])
            states.append(suffix_states[suffix_states != _ROOT])
        return np.concatenate(positions), np.concatenate(states)

    def patterns_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the patterns accepted by ``states`` and, for each, its index into ``states``."""
        starts = self.pattern_offsets[states]
        counts = self.pattern_offsets[states + 1] - starts
        return self.patterns[concat_ranges(starts, counts)], segment_ids(counts)

    def _states(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the automaton state after each symbol.

        A state depends on at most as many symbols as the longest pattern, so each lane starts that
        many symbols early to reach the correct state by its own start position. Where lanes
        overlap, the deeper state is correct, and it has the higher state ID.
        """
        lane_counts = -(-np.diff(offsets) // _LANE_WORDS)
        text_ids = segment_ids(lane_counts)
        lane_start = offsets[text_ids] + _LANE_WORDS * concat_ranges(0, lane_counts)
        stop = np.minimum(lane_start + _LANE_WORDS, offsets[text_ids + 1])
        position = np.maximum(lane_start - self.depth[-1], offsets[text_ids])
        current = np.zeros(len(text_ids), np.int64)
        states = np.zeros(len(symbols), np.int64)
        while len(position):
            current = self._step(current, symbols[position])
            states[position] = np.maximum(states[position], current)
            position += 1
            is_active = position < stop
            position = position[is_active]
            stop = stop[is_active]
            current = current[is_active]
        return states

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        edges = KeyHashTable(self.edge_keys, self.edge_slots)
        next_states = edges.find(_edge_keys(states, symbols)) + 1
        misses = np.flatnonzero((next_states == _ROOT) & (states != _ROOT))
        if len(misses):
            next_states[misses] = self._step(
                self.failure[states[misses]], symbols[misses]
            )
        return next_states


def _edge_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return symbols + states.astype(np.uint64) * GOLDEN_RATIO_64
