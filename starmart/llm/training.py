"""Shared training utilities for the small models: bounded sampling and Adagrad optimizers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import MAX_BROADCAST_IDS, text_of


def sample_by_hash(df: DataFrame, hash_key: Column, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` distinct rows with the lowest 64-bit ``hash_key``.

    Rows whose hash is far too high to be sampled are filtered out before the shuffle, so the final
    top-k task receives about twice ``max_rows`` rows regardless of the number of partitions.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    candidates_df = df.filter(hash_key.cast("double") <= (2 * fraction - 1) * 2.0**63)
    return candidates_df.distinct().orderBy(hash_key, *df.columns).limit(max_rows)


def sample_texts(
    docs: DataFrame,
    candidates: DataFrame,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most ``max_rows`` texts whose IDs are in the first column of ``candidates``.

    IDs are sampled by hash, so the result is independent of partitioning, and only sampled IDs are
    broadcast. The result contains ``text`` and the other columns of ``candidates``. If several
    texts share an ID, the lexicographically smallest is used.
    """
    if not 1 <= max_rows <= MAX_BROADCAST_IDS:
        raise ValueError(f"A training sample has from 1 to {MAX_BROADCAST_IDS} rows")
    candidates = candidates.toDF("id", *candidates.columns[1:]).dropna()
    sampled_ids_df = sample_by_hash(candidates, F.xxhash64("id"), max_rows)
    texts_df = docs.select(
        F.col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    joined_df = texts_df.join(F.broadcast(sampled_ids_df), "id")
    return joined_df.groupBy(*candidates.columns).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adagrad:
    """Adagrad optimizer that updates an array in place with decaying per-element learning rates."""

    def __init__(self, values: np.ndarray, rate: float, initial_square: float = 1e-8):
        self.values, self.rate = values, rate
        self._squares = np.full_like(values, initial_square)

    def step(self, gradient: np.ndarray, l1: float = 0.0) -> None:
        """Take a gradient descent step, then apply L1 soft-thresholding with strength ``l1``."""
        self._squares += gradient**2
        rates = self.rate / np.sqrt(self._squares)
        self.values -= rates * gradient
        self.values -= self.values.clip(-l1 * rates, l1 * rates)


class SparseAdagrad:
    """Adagrad optimizer for sparse row updates to a large table, with L1 and L2 penalties.

    Regularization is lazy: penalties for skipped steps are applied when a row is next updated.
    """

    def __init__(self, values: np.ndarray, rate: float, initial_square: float):
        self.values, self.rate = values, rate
        self._squares = np.full_like(values, initial_square)
        self._steps = 0
        self._last_moved = np.zeros(len(values), np.int32)

    def step(
        self,
        indices: np.ndarray,
        gradient: np.ndarray,
        l1: np.ndarray | float = 0.0,
        l2: float = 0.0,
    ) -> None:
        """Update the rows at the distinct ``indices``. ``gradient`` has one row per index."""
        self._steps += 1
        elapsed = (self._steps - self._last_moved[indices, None]).astype(
            self.values.dtype
        )
        values = self.values.take(indices, axis=0)
        gradient = gradient.astype(values.dtype) + l2 * values
        accumulator = self._squares.take(indices, axis=0) + gradient**2
        rates = self.rate / np.sqrt(accumulator)
        values = (values - rates * gradient) / (1 + l2 * (elapsed - 1) * rates)
        if np.any(l1):
            values -= values.clip(-l1 * elapsed * rates, l1 * elapsed * rates)
        self.values[indices], self._squares[indices] = values, accumulator
        self._last_moved[indices] = self._steps
