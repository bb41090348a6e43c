"""End-to-end pipeline tests on a synthetic corpus with content for every stage to remove."""

from __future__ import annotations

import random

import pytest
import tokenizers

import corpus_pipeline
from starmart.llm.queries import default_tokenizer_file
from starmart.sources.scratch import save
from tests.llm.texts import junk, prose, table

DOCS_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, score string, kept int, `odd.name` int"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict]:
    """Write the input tables and return their directory and the expected output texts by ID."""
    rng = random.Random(1)
    source_dir = str(tmp_path_factory.mktemp("corpus"))
    question, footer = prose(rng, 30), prose(rng, 12)
    expected_texts = {n: prose(rng, 120) for n in range(300)} | {None: prose(rng, 120)}
    expected_texts[1] += f"\n{footer}"
    texts = expected_texts | {n: junk(rng, 100) for n in range(300, 380)}
    texts[2] = f"{expected_texts[2]}\n{footer} more"
    texts[400] = expected_texts[3]
    texts[401] = expected_texts[4].replace(". ", ".\n")
    texts[402] = f"{prose(rng, 100)} {question}"

    rows = [
        (n, text, len(text), "theirs", 7, None)
        for n, text in [*texts.items(), (5, texts[5])]
    ]
    tables = {
        "documents": table(spark, rows, DOCS_SCHEMA),
        "labels": table(
            spark,
            [(n, 1) for n in [*expected_texts, 401]],
            "doc_id bigint, quality int",
        ),
        "benchmark": table(spark, [(1, question)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return source_dir, expected_texts


def test_encodes_only_clean_deduplicated_documents(spark, corpus):
    source_dir, expected_texts = corpus
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_file())
    actual = corpus_pipeline.run(spark, source_dir).collect()
    assert len(actual) == len(expected_texts)
    assert {row.doc_id: row.token_ids for row in actual} == {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in expected_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_nulls_and_extra_columns(spark, corpus, name, stage):
    long_text = prose(random.Random(2), 50_000)
    rows = [
        (900, None, None, "a", 1, 2),
        (901, "", 0, None, None, 3),
        (None, long_text, 5, "b", 0, 4),
    ]
    result_df = save(stage(spark, table(spark, rows, DOCS_SCHEMA), corpus[0]))
    if stage is corpus_pipeline.tokenize:
        assert sorted(row.n_tokens > 0 for row in result_df.collect()) == [
            False,
            False,
            True,
        ]
    else:
        assert result_df.dtypes == table(spark, [], DOCS_SCHEMA).dtypes
        assert sorted(map(tuple, result_df.collect()), key=str) == rows
    assert stage(spark, table(spark, [], DOCS_SCHEMA), corpus[0]).collect() == []
