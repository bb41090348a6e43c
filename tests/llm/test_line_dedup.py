"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.llm import line_dedup
from starmart.llm.line_dedup import remove_similar_lines
from tests.llm.texts import (
    ODD_TEXTS,
    replace_random_words,
    collect_sorted_by_id,
    create_docs_df,
    prose,
    table,
)


def brute_force_line_dedup(texts: list[str | None], threshold: Fraction) -> list[tuple]:
    seen, results = [], []
    for text in texts:
        lines, nonblank_count, removed = (text or "").split("\n"), 0, []
        for line_number, line in enumerate(lines):
            if tokens := set(line.encode().lower().split()):
                if any(
                    len(tokens & seen_tokens) >= threshold * len(tokens | seen_tokens)
                    for seen_tokens in seen
                ):
                    removed.append(line_number)
                seen.append(tokens)
                nonblank_count += 1
        kept_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results.append((nonblank_count, removed, None if text is None else kept_text))
    return results


def collect_results(result_df) -> list[tuple]:
    return [
        (row.n_lines, row.removed_lines, row.kept_text)
        for row in collect_sorted_by_id(result_df)
    ]


def test_matches_brute_force_near_threshold_across_line_lengths(spark):
    rng = random.Random(1)
    lines = [
        "",
        " \r",
        "A b c d",
        "d c b a E",
        "a b c d e f",
        "a b c d e f g h",
        "É",
        "é",
    ]
    for size in (1, 3, 5, 9, 20, 60, 70, 80, 170, 200, 450, 1000, 2600):
        base = prose(rng, size)
        lines += [
            base,
            base,
            *(
                replace_random_words(rng, base, rng.randint(0, size // 6))
                for _ in range(5)
            ),
        ]
        lines += [
            " ".join(base.split(" ")[: size * percent // 100])
            for percent in (70, 78, 82, 90)
        ]
    rng.shuffle(lines)
    texts = [
        *ODD_TEXTS,
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 3)),
    ]
    docs_df = create_docs_df(spark, texts).withColumns(
        {"line": F.lit(1), "kept_text": F.lit(2)}
    )
    assert collect_results(remove_similar_lines(docs_df)) == brute_force_line_dedup(
        texts, Fraction(4, 5)
    )


@pytest.mark.parametrize(
    ("threshold", "words"), [(Fraction(4, 5), 50), (Fraction(2, 3), 58)]
)
def test_finds_all_matches_with_skewed_and_salted_posting_lists(
    spark, monkeypatch, like_a_cluster, threshold, words
):
    monkeypatch.setattr(line_dedup, "_LIST_POSTINGS", 40)
    monkeypatch.setattr(line_dedup, "_FIRST_REACH", 4)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(words)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(36, 42))) for _ in range(250)]
    result_df = remove_similar_lines(
        create_docs_df(spark, texts), threshold=threshold, frequency_slots=50
    )
    expected = brute_force_line_dedup(texts, threshold)
    assert 10 < sum(bool(removed) for _, removed, _ in expected) < 240
    assert collect_results(result_df) == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b\nc"), (7, "a b"), (7, "a b"), (9, "d\ne"), (9, "d\nf")]
    result_df = remove_similar_lines(table(spark, rows)).select(
        "doc_id", F.size("removed_lines")
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (7, 0),
        (7, 0),
        (9, 0),
        (9, 1),
        (None, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(create_docs_df(spark, [])).collect() == []
