"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.aho_corasick import Automaton
from starmart.llm.decontamination import find_contamination
from tests.llm.texts import (
    ODD_TEXTS,
    collect_sorted_by_id,
    create_docs_df,
    prose,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def normalise_and_tokenise(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    doc_words = normalise_and_tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalise_and_tokenise(item_text)
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions |= set(range(i, i + size))
                matched_ids |= set() if item_id is None else {str(item_id)}
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def collect_results(result_df) -> list[tuple]:
    return [
        (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in collect_sorted_by_id(result_df)
    ]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 900])
def test_finds_injected_passages_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    rng = random.Random(1)
    items = [(item_id, prose(rng, rng.randint(5, 40))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "nameless item"),
        (9, "one TWO"),
        items[10],
    ]
    texts = [
        *ODD_TEXTS,
        "a Nameless; item",
        items[3][1].upper(),
        prose(rng, 30_000) + items[0][1],
    ]
    for _, item in items[:12]:
        texts.append(
            f"{prose(rng, rng.choice([5, 60, 900]))} {item.replace(' ', ' -- ')} end"
        )
    texts += [items[2][1] + items[10][1]] * 2

    result_df = find_contamination(
        create_docs_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    assert collect_results(result_df) == [
        compute_expected_contamination(text, items, 13) for text in texts
    ]


def test_automata_are_compiled_on_executors(spark, monkeypatch):
    # The patch only affects the driver: worker processes import the unpatched class.
    monkeypatch.setattr(
        Automaton, "of", lambda *_: pytest.fail("compiled outside a task")
    )
    rng = random.Random(3)
    items = [(item_id, prose(rng, 30)) for item_id in range(20)]
    texts = [f"before {item} after" for _, item in items]
    result_df = find_contamination(
        create_docs_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        automaton_bytes=900,
    )
    assert collect_results(result_df) == [
        compute_expected_contamination(text, items, 13) for text in texts
    ]


def test_finds_overlapping_and_nested_ngrams(spark):
    rng = random.Random(2)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 9)))) for n in range(15)]
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 300))) for _ in range(60)]
    result_df = find_contamination(
        create_docs_df(spark, texts), table(spark, items, ITEMS_SCHEMA), window_words=6
    )
    assert collect_results(result_df) == [
        compute_expected_contamination(text, items, 6) for text in texts
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = table(
        spark, [("q1", "Où est 😀?", "Über Bord")], "name string, q string, a string"
    )
    text = "Ça va… Où   EST (😀), eh? Über-bord!"
    docs_df = create_docs_df(spark, ["é" * 9, text]).withColumns(
        {"n_hit": F.lit("x"), "annotation": F.lit(1)}
    )
    result_df = find_contamination(
        docs_df, benchmark_df, item_id_column="name", item_columns=["q", "a"]
    )
    row = collect_sorted_by_id(result_df)[1]
    assert [text[span.start : span.end] for span in row.spans] == [
        "Où   EST (😀",
        "Über-bord",
    ]
    assert (row["items"], row.n_hit, row.annotation) == (["q1"], 5, 1)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = create_docs_df(spark, ["key" + " x" * 19, "key" + " x" * 20])
    result_df = find_contamination(docs_df, table(spark, [(1, "key")], ITEMS_SCHEMA))
    assert [row.contaminated for row in collect_sorted_by_id(result_df)] == [
        True,
        False,
    ]


def test_handles_empty_input_and_null_ids(spark):
    empty_benchmark_df = table(spark, [], ITEMS_SCHEMA)
    docs_df = table(spark, [(None, "some words")])
    assert collect_results(find_contamination(docs_df, empty_benchmark_df)) == [
        (2, 0, [], False)
    ]
    assert (
        find_contamination(
            create_docs_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
