"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import minhash
from starmart.llm.arrays import mix64
from starmart.llm.minhash import circulant_signatures, find_near_duplicates
from tests.llm.texts import (
    ODD_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    find_connected_components,
    create_docs_df,
    prose,
    table,
)


def brute_force_jaccard_dedup(texts: list[str | None], width: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        } - {()}

    shingle_sets = [extract_shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = find_connected_components(len(shingle_sets), edges)
    return [
        (len(shingle_set), root, root == n)
        for n, (shingle_set, root) in enumerate(zip(shingle_sets, roots))
    ]


def collect_results(result_df) -> list[tuple]:
    return [
        (row.n_shingles, row.component_id, row.kept)
        for row in collect_sorted_by_id(result_df)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_handles_duplicates_transitive_matches_and_edge_cases(spark, width):
    rng = random.Random(width)
    edit_chain = [prose(rng, 200)]
    long_text = prose(rng, 30_000)
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    at_threshold = [" ".join("abcdefghijklmno"[: n + width - 1]) for n in (8, 10)]
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *edit_chain,
        *at_threshold,
        "A",
        "a\tb",
        "A  B",
        "b a",
        "É x",
        "é x",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        *(prose(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    docs_df = create_docs_df(spark, texts).withColumns(
        {"kept": F.lit("x"), "node": F.lit(1), "id": F.lit(2)}
    )
    assert collect_results(
        find_near_duplicates(docs_df, shingle_words=width)
    ) == brute_force_jaccard_dedup(texts, width)


def test_matches_brute_force_for_sparse_cluster_spanning_many_blocks(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(minhash, "_BLOCK_SETS", 8)
    rng = random.Random(3)
    base = prose(rng, 150)
    variants = [replace_random_words(rng, base, rng.randint(5, 8)) for _ in range(50)]
    texts = variants + [
        replace_random_words(rng, variant, rng.randint(5, 9)) for variant in variants
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(create_docs_df(spark, texts), shingle_words=2)
    assert collect_results(result_df) == brute_force_jaccard_dedup(texts, 2)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b"),
        (None, "c d"),
        (7, "a b"),
        (7, "a b"),
        (7, "e f"),
        (2**63 - 1, "g"),
    ]
    result_df = find_near_duplicates(table(spark, rows)).select(
        "text", "doc_id", "component_id", "kept"
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        ("a b", 7, 7, True),
        ("a b", 7, 7, True),
        ("a b", None, 7, False),
        ("c d", None, None, True),
        ("e f", 7, 7, True),
        ("g", 2**63 - 1, 2**63 - 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    shingles = mix64(
        np.concatenate([np.arange(0, 800), np.arange(200, 1000)]).astype(np.uint64)
    )
    left, right = circulant_signatures(shingles, np.array([0, 800, 1600]), 4096, seed=1)
    assert (left == right).mean() == pytest.approx(0.6, abs=0.03)
