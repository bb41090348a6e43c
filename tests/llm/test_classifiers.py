"""Tests for the quality and toxicity classifiers, evaluated on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.quality import QualityModel
from starmart.llm.toxicity import ToxicityModel
from tests.llm.texts import (
    ODD_TEXTS,
    collect_sorted_by_id,
    junk,
    create_docs_df,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_quality_model_learns_scores_and_prior_without_negative_labels(spark):
    rng = random.Random(1)
    is_good = [rng.random() < 0.7 for _ in range(1500)]
    texts = [(prose if good else junk)(rng, rng.randint(30, 200)) for good in is_good]
    trusted_df = table(spark, [(n,) for n in range(500) if is_good[n]], "doc_id bigint")
    model = QualityModel.train(
        create_docs_df(spark, texts[:1200]), trusted_df, sample_rows=1000
    )
    assert model.prior == pytest.approx(0.7, abs=0.06)

    scored = collect_sorted_by_id(model.score(create_docs_df(spark, texts[1200:])))
    assert (
        sum((row.score >= 0.3) == good for row, good in zip(scored, is_good[1200:]))
        >= 291
    )


def test_toxicity_model_learns_nonlinear_word_interactions(spark):
    # Synthetic XOR data: each adjective is toxic for one fictional group and benign for the other.
    phrase_labels = {
        "slimy elves": 1,
        "rusty gnomes": 1,
        "slimy gnomes": 0,
        "rusty elves": 0,
    }
    rng = random.Random(2)
    phrases = rng.choices([*phrase_labels, "", ""], k=3000)
    docs_df = create_docs_df(
        spark,
        [f" {prose(rng, 15)} ".join(f"{phrase} x".split(" ")) for phrase in phrases],
    )
    labels_df = table(
        spark,
        [(n, phrase_labels.get(phrase, 0)) for n, phrase in enumerate(phrases[:2600])],
        LABELS_SCHEMA,
    )

    scored = collect_sorted_by_id(
        ToxicityModel.train(docs_df, labels_df).score(docs_df)
    )[2600:]
    assert (
        sum(
            (row.score >= 0.5) == phrase_labels.get(phrases[row.doc_id], 0)
            for row in scored
        )
        >= 392
    )


def generate_synthetic_words(rng: random.Random, count: int) -> list[str]:
    """Generate random strings to use as placeholders for toxic or benign words."""
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(count)]


def train_toxicity_model(
    spark, examples: list[tuple[str, int]], **options
) -> ToxicityModel:
    texts, labels = zip(*examples)
    docs_df = create_docs_df(spark, texts)
    return ToxicityModel.train(
        docs_df, table(spark, enumerate(labels), LABELS_SCHEMA), **options
    )


@pytest.mark.parametrize("ending", ["", " page {}"], ids=["exact", "near"])
def test_toxicity_model_is_robust_to_duplicates_of_long_clean_text(spark, ending):
    rng = random.Random(4)
    insults = generate_synthetic_words(rng, 20)
    long_text = " ".join(generate_synthetic_words(rng, 1200))
    toxic = [f"{prose(rng, 20)} {insults[n % 20]}" for n in range(300)]
    clean = [prose(rng, 21) for _ in range(700)]
    examples = [(text, 1) for text in toxic[100:]] + [(text, 0) for text in clean[100:]]
    model = train_toxicity_model(
        spark, examples + [(long_text + ending.format(n), 0) for n in range(400)]
    )
    assert np.mean(model.predict(pa.array(toxic[:100])) >= 0.5) >= 0.95
    assert np.mean(model.predict(pa.array(clean[:100])) >= 0.5) <= 0.02


def test_toxicity_training_sample_is_deduplicated(spark):
    examples = [
        (word, n % 2)
        for n, word in enumerate(generate_synthetic_words(random.Random(5), 40))
    ]
    texts = pa.array([text for text, _ in examples])
    expected = train_toxicity_model(spark, examples, sample_rows=40).predict(texts)
    actual = train_toxicity_model(
        spark, examples + examples[:1] * 2000, sample_rows=40
    ).predict(texts)
    assert actual.tolist() == expected.tolist()


def test_rare_terms_contribute_to_toxicity_score(spark):
    words = generate_synthetic_words(random.Random(6), 40)
    model = train_toxicity_model(spark, [(word, n % 2) for n, word in enumerate(words)])
    scores = model.predict(pa.array(words))
    assert scores[1::2].min() > scores[::2].max()


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_scores_edge_case_rows_independently_of_partitioning(spark, kind):
    rows = [
        *enumerate([*ODD_TEXTS, prose(random.Random(3), 100_000)]),
        (4, "b"),
        *[(None, "a")] * 2,
    ]
    docs_df = table(spark, rows).withColumns(
        {"score": F.lit("x"), "id": F.lit(0), "toxic": F.lit(1)}
    )
    labels_df = table(
        spark,
        [(0, 1), (4, 1), (4, 1), (4, 0), (None, 1), (6, None), (99, 0)],
        LABELS_SCHEMA,
    )

    def train_and_score(df) -> list[tuple]:
        scored_df = kind.train(df, labels_df).score(df).select("text", "score")
        return sorted(map(tuple, scored_df.collect()), key=str)

    actual = train_and_score(docs_df)
    assert actual == train_and_score(docs_df.repartition(5))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert (
        len(set(actual)) == len(dict(actual)) and dict(actual)[None] == dict(actual)[""]
    )


@pytest.mark.parametrize("kind, default", [(QualityModel, 0.5), (ToxicityModel, 0.0)])
def test_handles_empty_input(spark, kind, default):
    empty_df = create_docs_df(spark, [])
    model = kind.train(empty_df, table(spark, [], LABELS_SCHEMA))
    assert model.score(empty_df).collect() == []
    assert model.score(create_docs_df(spark, ["any text"])).first().score == default
