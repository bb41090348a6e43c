"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.binary_codes import QuantizedVectors
from starmart.llm.embedding_dedup import find_similar_vectors
from tests.llm.texts import collect_sorted_by_id, find_connected_components, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, bases: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.normal(size=bases.shape)
    orthogonal = l2_normalise(
        noise - (noise * bases).sum(axis=1, keepdims=True) * bases
    )
    return cosine * bases + math.sqrt(1 - cosine**2) * orthogonal


def run_similarity_search(spark, vectors: np.ndarray, **options) -> list:
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return collect_sorted_by_id(find_similar_vectors(vectors_df, **options))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    bases = l2_normalise(rng.normal(size=(1500, 64)))
    neighbours = [
        generate_vectors_at_cosine(rng, bases[:1000], 0.9001),
        generate_vectors_at_cosine(rng, bases[1000:], 0.8999),
    ]
    link_counts = np.array(
        [
            row.n_links
            for row in run_similarity_search(
                spark, np.concatenate([bases, *neighbours])
            )
        ]
    )
    assert link_counts[:1000].mean() >= 0.98
    assert link_counts[1000:1500].max() == 0
    assert (link_counts[:1500] == link_counts[1500:]).all()


def test_counts_each_link_once_with_tiled_buckets_and_duplicates(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    centre = np.tile(l2_normalise(rng.normal(size=20)), (80, 1))
    cluster = np.concatenate(
        [
            generate_vectors_at_cosine(rng, centre, 0.99),
            generate_vectors_at_cosine(rng, centre, 0.91),
        ]
    )
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[:9], cluster[:3], 3 * cluster[:2]])
    )
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    roots = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (count - 1, roots[n], roots[n] == n)
        for n, count in enumerate(adjacency.sum(axis=1))
    ]
    actual = run_similarity_search(
        spark, vectors, bucket_rows=16, recall=1 - 1e-7, deviations=6
    )
    assert [(row.n_links, row.component_id, row.kept) for row in actual] == expected


def test_counts_links_in_large_cluster_without_materialising_pairs(spark):
    """A cluster of 20,000 near-duplicate vectors has about 200 million matching pairs."""
    rng = np.random.default_rng(4)
    cluster = generate_vectors_at_cosine(
        rng, np.tile(l2_normalise(rng.normal(size=32)), (20_000, 1)), 0.98
    )
    actual = run_similarity_search(spark, np.concatenate([cluster, -cluster[:1]]))
    assert {(row.n_links, row.component_id) for row in actual} == {
        (19_999, 0),
        (0, 20_000),
    }


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0]),
    ]
    rows += [(22, [1e-300, 0.0]), (None, [2.0, 0.1])]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).withColumns(
        {"n_links": F.lit("x"), "weight": F.lit(9)}
    )
    actual = [
        (r.n_links, r.component_id, r.kept)
        for r in collect_sorted_by_id(find_similar_vectors(vectors_df))
    ]
    singletons = [(0, vec_id, True) for vec_id in [*range(12), 20]]
    assert actual == [*singletons, (2, 21, True), *[(2, 21, False)] * 3]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_estimates_are_unbiased_and_bounds_prune_unrelated_pairs():
    rng = np.random.default_rng(3)
    base = l2_normalise(rng.normal(size=(1, 48)))
    pair = np.concatenate([base, generate_vectors_at_cosine(rng, base, 0.7)])
    estimates = [
        QuantizedVectors.of(pair, seed).estimates()[0, 1] for seed in range(400)
    ]
    assert np.mean(estimates) == pytest.approx(0.7, abs=0.01)

    candidate_mask = QuantizedVectors.of(
        l2_normalise(rng.normal(size=(300, 64))), seed=0
    ).may_reach(0.9, 4.0)
    assert candidate_mask.sum() - 300 < 10
