"""Tests for the queries on the source tables against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from starmart.llm import queries
from starmart.llm.pii_patterns import PATTERN_KINDS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_pii import find_expected_pii_spans
from tests.llm.test_suffix_dedup import brute_force_substring_dedup


def column(source_dir: str, table_name: str, column_name: str) -> dict:
    """Read a Parquet column into a dict keyed by ID, in ascending ID order."""
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "benchmark_contamination", "near_duplicate_documents"]
)
def test_query_matches_reference_sql(spark, sources, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sources["medium"]), name, sources["medium"]
    )


def test_bpe_round_trip_matches_reference_tokenizer(spark, sources):
    tokenizer = tokenizers.Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc_id, text in column(sources["small"], "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
        )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, sources["small"])) == expected
    )


def test_repeated_passages_match_brute_force(spark, sources):
    texts = column(sources["small"], "documents", "text")
    sizes = [len(text.encode()) for text in texts.values()]
    assert collect_sorted_rows(queries.repeated_passages(spark, sources["small"])) == [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, (spans, kept_bytes) in zip(
            texts, sizes, brute_force_substring_dedup(texts.values(), 100)
        )
    ]


def test_repeated_lines_match_brute_force(spark, sources):
    texts = column(sources["small"], "documents", "text")
    expected = brute_force_line_dedup(texts.values(), Fraction(4, 5))
    assert collect_sorted_rows(queries.repeated_lines(spark, sources["small"])) == [
        (doc_id, n_lines, len(removed), removed, kept_text)
        for doc_id, (n_lines, removed, kept_text) in zip(texts, expected)
    ]


def test_personal_data_includes_all_pattern_matches(spark, sources):
    texts = column(sources["medium"], "documents", "text")
    actual = collect_sorted_rows(queries.personal_data(spark, sources["medium"]))
    for text, (_, *counts, checksum, spans) in zip(texts.values(), actual, strict=True):
        matches = sorted(
            find_expected_pii_spans(text),
            key=lambda m: (m[1], PATTERN_KINDS.index(m[0])),
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert counts == [
            sum(match[0] == kind for match in matches) for kind in PATTERN_KINDS
        ]
        assert checksum == sha256(",".join(expected_spans).encode())
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_split(spark, sources, query, label, accuracy):
    labels = column(sources["large"], "labels", label)
    scored = query(spark, sources["large"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= accuracy
    )


def test_embedding_link_counts_match_brute_force(spark, sources):
    vectors = np.array(
        list(column(sources["medium"], "embeddings", "embedding").values())
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, sources["medium"])
    )
    assert [row[1] for row in actual] == (
        (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    ).tolist()
