"""Inference in a semi-Markov conditional random field (Sarawagi and Cohen, NeurIPS 2004).

A segmentation splits a sequence into labelled segments. Its score is the sum of its segment scores
and label transition scores. Segment length is bounded, so Viterbi decoding and marginals take time
linear in the sequence length. Inference is vectorised over a batch of sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Label for non-entity tokens. Also used as the start and end state of every sequence.
OUTSIDE = 0

IMPOSSIBLE = -1e9


class Segments(NamedTuple):
    """Candidate segments, each spanning ``size`` tokens from index ``start`` of a ``sequence``."""

    sequence: np.ndarray
    start: np.ndarray
    size: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of sequences, built from per-segment label scores."""

    def __init__(
        self,
        lengths: np.ndarray,
        segments: Segments,
        scores: np.ndarray,
        transitions: np.ndarray,
    ):
        self._segments = segments
        self._scores = scores
        self._transitions = transitions
        self._steps = lengths.max() + 1
        self._longest = segments.size.max(initial=1)
        shape = (self._steps, self._longest, len(lengths), len(transitions))
        # Indexed by [start, size - 1, sequence, label]. Sequences are padded with OUTSIDE tokens.
        self._grid = np.full(shape, IMPOSSIBLE)
        self._grid[:, 0, :, OUTSIDE][np.arange(self._steps)[:, None] >= lengths] = 0
        self._grid[segments.start, segments.size - 1, segments.sequence] = scores

    def best_entities(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (sequence, start, exclusive end, label) for each entity on the Viterbi paths."""
        alpha_end, alpha_start = self._forward(np.max)
        sequences = np.arange(alpha_end.shape[1])
        ends, labels = np.full(len(sequences), self._steps), np.full(
            len(sequences), OUTSIDE
        )
        size_idx = np.arange(self._longest)[:, None]
        while len(sequences):
            starts = ends - 1 - size_idx
            clipped_starts = np.maximum(starts, 0)
            path_scores = alpha_start[clipped_starts, sequences, labels]
            path_scores = (
                path_scores + self._grid[clipped_starts, size_idx, sequences, labels]
            )
            starts = (
                ends - 1 - np.where(starts >= 0, path_scores, -np.inf).argmax(axis=0)
            )
            entities = np.column_stack([sequences, starts, ends, labels])[
                labels != OUTSIDE
            ]
            yield from map(tuple, entities.tolist())
            labels = (
                alpha_end[starts, sequences] + self._transitions.T[labels]
            ).argmax(axis=1)
            sequences, ends, labels = (
                array[starts > 0] for array in (sequences, starts, labels)
            )

    def marginals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-segment label marginals and expected transition counts (forward-backward)."""
        alpha_end, alpha_start = self._forward(_log_sum_exp)
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.zeros_like(alpha_start)
        for start in reversed(range(self._steps)):
            beta_next = beta_end[start + 1 : start + 1 + self._longest]
            beta_start[start] = _log_sum_exp(
                self._grid[start, : len(beta_next)] + beta_next, axis=0
            )
            beta_end[start] = _log_sum_exp(
                self._transitions + beta_start[start][:, None], axis=2
            )

        sequence, start, size = self._segments
        log_z = alpha_end[-1, :, OUTSIDE, None]
        context_scores = (
            alpha_start[start, sequence]
            + beta_end[start + size, sequence]
            - log_z[sequence]
        )
        transition_log_probs = (
            (alpha_end[:-1] - log_z)[..., None]
            + self._transitions
            + beta_start[:, :, None]
        )
        return np.exp(context_scores + self._scores), np.exp(transition_log_probs).sum(
            axis=(0, 1)
        )

    def _forward(
        self, reduce_fn: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores at segment ends and starts, by [position, sequence, label]."""
        alpha_start = np.empty_like(self._grid[:, 0])
        alpha_end = np.full((self._steps + 1, *alpha_start.shape[1:]), IMPOSSIBLE)
        alpha_end[0, :, OUTSIDE] = 0
        for step in range(self._steps):
            alpha_start[step] = reduce_fn(
                alpha_end[step][..., None] + self._transitions, axis=1
            )
            starts = np.arange(max(0, step + 1 - self._longest), step + 1)
            alpha_end[step + 1] = reduce_fn(
                alpha_start[starts] + self._grid[starts, step - starts], axis=0
            )
        return alpha_end, alpha_start


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
