"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names. Empty input produces empty output. ``sf_dir`` is the directory containing
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import Tokenizer
from starmart.llm.corpus import has_unique_ids
from starmart.llm.decontamination import find_contamination
from starmart.llm.line_dedup import remove_similar_lines
from starmart.llm.minhash import find_near_duplicates
from starmart.llm.queries import (
    MIN_QUALITY,
    default_tokenizer_file,
    read,
    train_quality_model,
)
from starmart.llm.storage import workspace
from starmart.sources.scratch import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Null text is scored as an empty string."""
    aliased_df = _alias_passthrough_columns(docs)
    model = train_quality_model(aliased_df, read(spark, sf_dir, "labels"))
    return _restore_passthrough_columns(
        model.score(aliased_df).filter(F.col("score") >= MIN_QUALITY), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and update ``n_chars`` if the column exists.

    Documents that lose all their words are dropped. Documents that had no words to begin with,
    including those with null text, are unchanged.
    """
    deduped_df = remove_similar_lines(_alias_passthrough_columns(docs))
    removed_count = F.size("removed_lines")
    column_updates = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(removed_count > 0, length).otherwise(
            F.col("n_chars")
        )
    remaining_df = deduped_df.filter(
        (removed_count == 0) | (removed_count < F.col("n_lines"))
    )
    return _restore_passthrough_columns(remaining_df.withColumns(column_updates), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Texts without words are never matched as near-duplicates. Rows with the same ID and text are
    deduplicated.
    """
    aliased_df = _alias_passthrough_columns(docs)
    deduped_df = find_near_duplicates(
        aliased_df, shingle_words=5, threshold=0.8
    ).filter("kept")
    if not has_unique_ids(aliased_df, "doc_id"):
        deduped_df = deduped_df.dropDuplicates(["doc_id", "text"])
    return _restore_passthrough_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose word overlap with benchmark passages reaches 5%. Keep rows without words."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(flagged_df.filter(~F.col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs with checksums of the IDs and the decoded text. Null text has no tokens."""
    text_df = docs.select("doc_id", "text")
    return (
        Tokenizer.compile(text_df, default_tokenizer_file())
        .round_trip(text_df)
        .drop("text")
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages, materializing each as Parquet. Only the final output is retained."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, encoding_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return save(encoding_stage(spark, docs, sf_dir), target)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    pipeline_columns = ("doc_id", "text", "n_chars")
    aliases = (
        name if name in pipeline_columns else f"column_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def _restore_passthrough_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
