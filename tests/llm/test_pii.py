"""Tests for PII detection: patterns vs. reference regexes, lattice vs. brute force, and accuracy.

All addresses, numbers, names and credentials in this file are synthetic test data.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.pii import PiiModel
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.pii_patterns import find_pattern_spans
from starmart.llm.semi_crf import OUTSIDE, Lattice, Segments
from tests.llm.texts import (
    ODD_TEXTS,
    collect_sorted_by_id,
    create_docs_df,
    prose,
    table,
)


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    rng = random.Random(1)
    return PiiModel.train(
        create_docs_df(spark, [*ODD_TEXTS, *(prose(rng, 80) for _ in range(300))])
    )


def find_expected_pii_spans(text: str) -> set[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        products = (
            digit * (1 + n % 2)
            for n, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(sum(divmod(product, 10)) for product in products) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(2), set()
    fragments = [
        *"..  -+@_(é\n0",
        "a.b",
        "1.",
        "25.",
        "256",
        "4111",
        "1111",
        "+49",
        "x@y",
        "007.",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=40))
        assert {
            span[:3] for span in find_pattern_spans(text)
        } == find_expected_pii_spans(text)
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert len(seen_kinds) == 4
    assert find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def test_lattice_matches_brute_force_enumeration():
    rng = np.random.default_rng(3)
    length = 5
    n_labels = 3
    spans = [
        (start, size)
        for start in range(length)
        for size in (1, 2, 3)
        if start + size <= length
    ]
    scores = rng.normal(size=(len(spans), n_labels))
    transitions = rng.normal(size=(n_labels, n_labels))

    def enumerate_labellings(start: int) -> list[list[tuple]]:
        first_segments = [
            (n, y)
            for n, span in enumerate(spans)
            if span[0] == start
            for y in range(n_labels)
        ]
        return [
            [(n, y), *rest]
            for n, y in first_segments
            for rest in enumerate_labellings(sum(spans[n]))
        ] or [[]]

    def compute_weight(labelling: list[tuple]) -> float:
        path = [OUTSIDE, *(label for _, label in labelling), OUTSIDE]
        return np.exp(
            sum(scores[segment] for segment in labelling)
            + sum(transitions[pair] for pair in pairwise(path))
        )

    expected_marginals = np.zeros_like(scores)
    total_weight = sum(map(compute_weight, enumerate_labellings(0)))
    for labelling in enumerate_labellings(0):
        expected_marginals[tuple(zip(*labelling))] += (
            compute_weight(labelling) / total_weight
        )
    expected_entities = {
        (0, spans[n][0], sum(spans[n]), y)
        for n, y in max(enumerate_labellings(0), key=compute_weight)
        if y
    }

    segments = Segments(np.zeros(len(spans), int), *np.array(spans).T)
    lattice = Lattice(np.array([length]), segments, scores, transitions)
    assert np.allclose(lattice.marginals()[0], expected_marginals)
    assert set(lattice.best_entities()) == expected_entities


def test_model_detects_pii_missed_by_patterns_without_false_positives(model):
    text = (
        "Dear Erika Beispiel, é😀 call (555) 010-4477 or write to jo@example.org or\n"
        'jo [at] example [dot] com. My SSN: 000-12-3456 and token = "0123456789abcdef0123456789"\n'
        "On 2024-03-15 version 3.11.2 cost $1,299.00 in New York, see commit 9fceb02d0ae598e9"
    )
    assert [
        (s.kind, text[s.start : s.end], s.learned) for s in model.spans([text])[0]
    ] == [
        ("name", "Erika Beispiel", True),
        ("phone", "(555) 010-4477", True),
        ("email", "jo@example.org", False),
        ("email", "jo [at] example [dot] com", True),
        ("ssn", "000-12-3456", True),
        ("secret", "0123456789abcdef0123456789", True),
    ]


def test_precision_and_recall_on_held_out_examples(model):
    rng = random.Random(4)
    texts, injected_spans = zip(
        *generate_synthetic_examples([prose(rng, 50) for _ in range(50)], 500, seed=9)
    )
    expected, actual = (
        {(n, *span[:3]) for n, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (injected_spans, model.spans(texts))
    )
    assert len(expected & actual) >= 0.95 * max(len(expected), len(actual))


def test_detects_all_spans_in_long_dense_text(model):
    (spans,) = model.spans(["on 2020-01-02 call (555) 010-4477 and " * 400])
    assert [span[:3] for span in spans] == [
        ("phone", 38 * n + 19, 38 * n + 33) for n in range(400)
    ]


@pytest.mark.parametrize(
    "name", ["Paweł Nowak", "Łucja Żak", "Иван Петров", "Νίκος Παππάς"]
)
def test_detects_names_in_cased_scripts(model, name):
    (spans,) = model.spans([f"write to Dr. {name} about it"])
    assert spans == [("name", 13, 13 + len(name), True)]


@pytest.mark.parametrize("letters", [48, 60, 400, 6000])
@pytest.mark.parametrize(
    "filler", ["and so on ", "and 7 more "], ids=["sparse", "dense"]
)
def test_detects_full_span_of_long_secrets_mid_text(model, letters, filler):
    prefixes = [f"{filler * count}password=" for count in range(120, 132)]
    actual = model.spans(
        [f"{prefix}{'qXzK' * (letters // 4)} {filler * 60}" for prefix in prefixes]
    )
    assert actual == [
        [("secret", len(prefix), len(prefix) + letters, True)] for prefix in prefixes
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        *enumerate([*ODD_TEXTS, prose(random.Random(5), 5000)]),
        *[(None, "at 10.0.0.1")] * 2,
    ]
    actual = collect_sorted_by_id(
        model.find(table(spark, rows).withColumn("spans", F.lit(0)))
    )
    assert [row.spans for row in actual] == [[]] * (len(rows) - 2) + [
        [("ip", 3, 11, False)]
    ] * 2

    empty_df = create_docs_df(spark, [])
    assert PiiModel.train(empty_df, sample_rows=40).find(empty_df).collect() == []
