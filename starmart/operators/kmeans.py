"""Deterministic k-means for standardized, low-dimensional points.

MLlib samples its initial centroids per partition, so its clusters depend on the partitioning. A
single initialization also often converges to a poor local optimum, and restarts multiply the passes
over the data. This module runs the restarts on a coarse histogram with at most 21 bins per feature,
then refines only the best result on the full data, using one Spark aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Histogram bins are half a standard deviation wide; outliers are clipped to the outermost bins.
_CELL_WIDTH, _OUTER_CELL = 0.5, 10
_STARTS, _MAX_STEPS, _TOLERANCE = 20, 50, 0.01


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = (
        " + ".join(
            f"pow({name} - ({value:.9e}), 2)" for name, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distances)})")


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to each row."""
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_centroids(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Fit ``k`` centroids with Lloyd's algorithm, or fewer if there are too few distinct points."""
    bins = [
        F.expr(
            f"least(greatest(round({name} / {_CELL_WIDTH}), -{_OUTER_CELL}), {_OUTER_CELL})"
        )
        for name in features
    ]
    means, weights = _compute_group_means(points, features, F.array(*bins))
    if not len(means):
        return np.zeros((1, len(features)))
    candidates = (
        _cluster_histogram(means, weights, k, seed) for seed in range(_STARTS)
    )
    _, centroids = min(candidates, key=lambda candidate: candidate[0])
    for _ in range(_MAX_STEPS):
        previous = _add_missing_centroids(points, features, centroids, k)
        centroids, _ = _compute_group_means(
            points, features, nearest_centroid(features, previous)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _TOLERANCE
        ):
            break
    return centroids


def _add_missing_centroids(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Repeatedly add the point farthest from its nearest centroid, up to ``k`` centroids."""
    while len(centroids) < k:
        min_distance = F.array_min(_squared_distances(features, centroids))
        candidates = points.select(*features).filter(min_distance > 1e-12)
        farthest = candidates.orderBy(min_distance.desc(), *features).first()
        if farthest is None:
            break
        centroids = np.vstack([centroids, farthest])
    return centroids


def _compute_group_means(
    points: DataFrame, features: Sequence[str], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's mean and size. Means are rounded to mask summation-order noise."""
    means = [F.round(F.avg(name), 7) for name in features]
    rows = sorted(points.groupBy(group_key).agg(F.count("*"), *means).collect())
    return np.array([row[2:] for row in rows]), np.array([row[1] for row in rows])


def _cluster_histogram(
    bin_means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the histogram and return the squared error and centroids."""
    rng, odds, centroids = np.random.default_rng(seed), weights, bin_means[:0]

    def compute_distances() -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    while len(centroids) < k and odds.any():
        centroids = np.vstack([centroids, rng.choice(bin_means, p=odds / odds.sum())])
        odds = weights * compute_distances().min(axis=1)
    for _ in range(_MAX_STEPS):
        labels = compute_distances().argmin(axis=1)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        centroids = (
            member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True)
        )
    return weights @ compute_distances().min(axis=1), centroids
