"""Binary quantization of randomly rotated vectors, with error bounds (Gao and Long, SIGMOD 2024).

Each unit vector is rotated and reduced to its sign bits. The cosine between the rotated vector and
this code is stored as a correction factor. Dividing the code's inner product with another vector by
the factor gives an unbiased estimate of cosine similarity. The factor also sets the error bound.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Pad vectors to a multiple of this many dimensions so the bounds hold for low-dimensional input.
_WORD_BITS = 64
_QUERY_LEVELS = 127


class QuantizedVectors(NamedTuple):
    """Per-vector packed ``signs``, correction ``factor``, and query ``levels`` scaled by ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
        """Quantize a matrix with one unit vector per row."""
        rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
        magnitudes = np.abs(rotated)
        step = magnitudes.max(axis=1) / _QUERY_LEVELS
        factor = magnitudes.sum(axis=1) / np.sqrt(rotated.shape[1])
        levels = np.rint(rotated / step[:, None]).astype(np.int8)
        return cls(np.packbits(rotated > 0, axis=1), factor, levels, step)

    def estimates(self) -> np.ndarray:
        """Estimate pairwise cosine similarity. Entry ``[i, j]`` uses code ``i`` and query ``j``."""
        signs = np.unpackbits(self.signs, axis=1).astype(np.float32) * 2 - 1
        dot_products = signs @ self.levels.astype(np.float32).T
        return (
            dot_products * self.step / (self.factor[:, None] * np.sqrt(signs.shape[1]))
        )

    def may_reach(self, threshold: float, z_score: float) -> np.ndarray:
        """Flag pairs whose cosine upper bound is at least ``threshold`` in both directions."""
        std_dev = np.sqrt(
            np.maximum(1 - self.factor**2, 0) / (self.levels.shape[1] - 1)
        )
        margin = z_score * std_dev * np.sqrt(1 - threshold**2)
        rounding = self.step * np.sqrt(self.levels.shape[1]) / 2
        mask = (
            self.estimates() + (margin[:, None] + rounding) / self.factor[:, None]
            >= threshold
        )
        return mask & mask.T


@lru_cache(maxsize=4)
def _random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return uniformly random orthonormal rows that rotate a vector into the padded space."""
    padded_dim = -(-dimension // _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(padded_dim, dimension))
    )
    return (q * np.sign(np.diag(r))).T
