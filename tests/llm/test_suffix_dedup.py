"""Tests for suffix-array deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import suffix_dedup
from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.suffix_buckets import bucket_runs, find_repeat_positions
from starmart.llm.suffix_dedup import remove_repeats
from tests.llm.texts import (
    ODD_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    create_docs_df,
    prose,
    table,
)


def brute_force_substring_dedup(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append((list(zip(starts, ends)), kept_bytes))
    return results


def collect_results(result_df) -> list[tuple]:
    return [
        ([tuple(s) for s in row.removed], bytes(row.kept_bytes))
        for row in collect_sorted_by_id(result_df)
    ]


def test_deduplicates_documents_passages_and_periodic_text(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    document = prose(rng, 400)
    texts = [
        *ODD_TEXTS,
        document,
        document,
        replace_random_words(rng, document, 9),
        passage[:99],
        passage + " " + passage,
    ]
    texts += [
        f"{prose(rng, rng.randrange(80))} {passage} {prose(rng, 20)}" for _ in range(12)
    ]
    texts += [
        "x" * 100,
        "x" * 99,
        "y" * 101,
        document[-60:],
        document[:60],
        prose(rng, 40_000) + document,
    ]
    colliding_columns = {
        name: F.lit("theirs") for name in ("id", "content", "result", "removed")
    }
    result_df = remove_repeats(
        create_docs_df(spark, texts).withColumns(colliding_columns)
    )
    assert collect_results(result_df) == brute_force_substring_dedup(texts, 100)
    assert result_df.select("id", "content", "result").first() == ("theirs",) * 3


def test_oversized_buckets_are_split_again(spark, monkeypatch, like_a_cluster):
    monkeypatch.setattr(suffix_dedup, "MAX_REFINED_BYTES", 4 * 12 * 2)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", [3, 1], k=rng.randrange(90))) for _ in range(60)]
    assert collect_results(
        remove_repeats(create_docs_df(spark, texts), length=12)
    ) == brute_force_substring_dedup(texts, 12)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "abcdef"),
        (7, "abcdef"),
        (7, "abcdef"),
        (9, "uvwxyz1"),
        (9, "uvwxyz2"),
    ]
    kept_sizes = [
        (r.doc_id, len(r.kept_bytes))
        for r in remove_repeats(table(spark, rows), length=6).collect()
    ]
    assert sorted(kept_sizes, key=str) == [(7, 6), (7, 6), (9, 1), (9, 7), (None, 0)]


def test_periodic_text_produces_few_runs():
    runs = bucket_runs(np.zeros(100_000, np.uint8), np.array([0, 100_000]), 100, 34)
    assert (len(runs.start), runs.count.sum()) == (1000, 99_901)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [1, 4, 5, 6, 11, 40])
def test_refinement_finds_all_occurrences_except_the_first(length):
    rng = random.Random(length)
    texts = [
        bytes(rng.choices(b"\0\xff", [9, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    first_occurrence: dict[bytes, int] = {}
    expected = [
        offset + pos
        for offset, text in zip(offsets, texts)
        for pos in range(len(text) - length + 1)
        if first_occurrence.setdefault(text[pos : pos + length], offset + pos)
        != offset + pos
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert sorted(find_repeat_positions(data, offsets, length)) == expected
