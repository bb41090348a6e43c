"""Queries that run each corpus operator on a full table and return a compact, auditable result.

``source`` is a directory containing ``documents.parquet`` and, as needed, ``labels``,
``benchmark``, ``pages`` and ``embeddings``. Large outputs are reduced to SHA-256 checksums in
lower-case hex.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import Tokenizer
from starmart.llm.decontamination import find_contamination
from starmart.llm.embedding_dedup import find_similar_vectors
from starmart.llm.line_dedup import remove_similar_lines
from starmart.llm.minhash import find_near_duplicates
from starmart.llm.pii import PiiModel
from starmart.llm.pii_patterns import PATTERN_KINDS
from starmart.llm.quality import QualityModel
from starmart.llm.suffix_dedup import remove_repeats
from starmart.llm.toxicity import ToxicityModel
from starmart.llm.warc_reader import read_packages
from starmart.llm.warc_writer import write_packages

# Inclusive score thresholds for classifying a text as high quality or toxic.
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5

_NUM_FOLDS = 5


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet``."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split, using high-quality documents as positive and all as unlabelled."""
    trusted_df = labels.filter(~is_held_out() & (F.col("quality") == 1))
    return QualityModel.train(docs.filter(~is_held_out()), trusted_df)


def warc_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write pages to WARC, read them back, and summarise each record and its full payload."""
    output_dir = write_packages(read(spark, source, "pages"), target)
    return read_packages(spark, output_dir).select(
        "page_id",
        _byte_length("payload").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    docs = read(spark, source, "documents")
    tokenizer = Tokenizer.compile(docs, tokenizer_file or default_tokenizer_file())
    return tokenizer.round_trip(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document counts and a checksum of kept bytes."""
    return remove_repeats(read(spark, source, "documents")).select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - _byte_length("kept_bytes")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return _array_size(F.filter(matches, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    docs = read(spark, source, "documents")
    matches = F.filter("spans", lambda span: ~span.learned)
    pii_df = PiiModel.train(docs).find(docs)
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read(spark, source, "documents")
    model = train_quality_model(docs, read(spark, source, "labels"))
    return _to_predictions(model.score(docs), MIN_QUALITY)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document's benchmark word overlap, matched items and contamination flag."""
    overlap_df = find_contamination(
        read(spark, source, "documents"), read(spark, source, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read(spark, source, "documents")
    model = ToxicityModel.train(
        docs, read(spark, source, "labels").filter(~is_held_out())
    )
    return _to_predictions(model.score(docs), MIN_TOXICITY)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles and flag the first of each cluster."""
    components_df = find_near_duplicates(
        read(spark, source, "documents"), shingle_words=2
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicates of earlier lines and its text with them removed."""
    return remove_similar_lines(read(spark, source, "documents")).select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        "kept_text",
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster vectors at cosine similarity >= 0.9, count links and flag each cluster's first."""
    components_df = find_similar_vectors(read(spark, source, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def _byte_length(value: Column | str) -> Column:
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
