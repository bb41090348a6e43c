"""Load product documents into the recommendations table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_white_space
from starmart.model import (
    BIGINT,
    DATE,
    DIM_PRODUCT,
    DIM_RECOMMENDATIONS,
    ENTRY_FIELDS,
    INT,
    TEXT,
    Table,
    column,
)
from starmart.operators.dedup import arrival_position, deduplicate_keep_last
from starmart.operators.joins import KeySet
from starmart.operators.merge import ChangeSet, MergeCounts
from starmart.plans.load import LoadTransaction
from starmart.sources.note_json import (
    land_note_files,
    read_note_files,
    read_note_lines,
    explode_entries,
)
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_ENTRIES = Table(
    "rejected_recommendations",
    "Entries that could not be loaded, with their original fields and the reason.",
    (
        column("run_date", DATE),
        column("file_id", BIGINT),
        column("file_path", TEXT),
        column(
            "note_no", BIGINT, "Position in the feed, or document number in the file."
        ),
        column("entry_no", INT),
        column("product_key", BIGINT),
        column("product_name", TEXT),
        *(column(name, TEXT) for name in ENTRY_FIELDS),
        column("reason", TEXT),
    ),
)

UNREADABLE_FILES = Table(
    "unreadable_note_files",
    "Collected files that are not one JSON array of product documents.",
    (column("file_id", BIGINT), column("file_path", TEXT), column("content", TEXT)),
)


@dataclass(frozen=True)
class RecommendationLoadReport:
    """Counts of entries submitted and skipped (by reason), plus the resulting merge counts."""

    entries_submitted: int
    entries_skipped: dict[str, int]
    rows: MergeCounts
    files_unreadable: int = 0


def build_name_key_map(products: DataFrame) -> DataFrame:
    """Return the highest ``product_key`` and the number of ``candidates`` per product name."""
    return products.groupBy("product_name").agg(
        F.max("product_key").alias("product_key"), F.count("*").alias("candidates")
    )


def resolve_products(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Match each document to a product by key, falling back to exact name only if the key is null.

    Adds ``outcome`` (by_key, unknown_key, by_name or unresolved), ``resolved_key`` and, for
    products matched by key, ``stored_name``.

    Keys and names share one lookup table, so the documents are joined only once.
    """
    by_key = products.selectExpr(
        "product_key AS claimed_key",
        "string(NULL) AS claimed_name",
        "product_key AS resolved_key",
        "product_name AS stored_name",
    )
    by_name = build_name_key_map(products).selectExpr(
        "product_name AS claimed_name", "product_key AS resolved_key"
    )
    lookup_df = by_key.unionByName(by_name, allowMissingColumns=True)
    join_condition = "claimed_key <=> product_key AND claimed_name <=> nvl2(product_key, NULL, product_name)"
    outcome = """
        CASE WHEN product_key IS NULL THEN nvl2(resolved_key, 'by_name', 'unresolved')
             ELSE nvl2(resolved_key, 'by_key', 'unknown_key') END
    """
    return (
        documents.join(lookup_df, F.expr(join_condition), "left")
        .withColumn("outcome", F.expr(outcome))
        .drop("claimed_key", "claimed_name")
    )


def validate_entries(resolved_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode resolved documents into entries and add a rejection ``reason`` (null if valid).

    The original entry fields are preserved; the ``trimmed`` struct holds their trimmed values.
    """
    trimmed = F.struct(*(strip_white_space(name).alias(name) for name in ENTRY_FIELDS))
    reason = """
        CASE WHEN outcome = 'unresolved' THEN 'unresolved_product'
             WHEN outcome = 'unknown_key' THEN 'unknown_key'
             WHEN nvl(trimmed.recommendation_type, '') = '' THEN 'blank_type'
             WHEN nvl(trimmed.recommendation_text, '') = '' THEN 'blank_text'
             WHEN nvl(trimmed.source_url, '') = '' THEN 'blank_url' END
    """
    if "file_id" not in resolved_df.columns:
        resolved_df = resolved_df.selectExpr(
            "*", "bigint(NULL) AS file_id", "string(NULL) AS file_path"
        )
    return (
        explode_entries(resolved_df, keep_empty)
        .withColumn("trimmed", trimmed)
        .withColumn("reason", F.expr(reason))
    )


def stage_validated_entries(load: LoadTransaction, documents: DataFrame) -> DataFrame:
    """Validate entries against the load's product dimension and materialize them for reuse."""
    resolved_df = resolve_products(documents, load.draft.read(DIM_PRODUCT))
    validated_df = validate_entries(resolved_df).select(
        *REJECTED_ENTRIES.columns, "resolved_key"
    )
    return load.scratch.materialize(validated_df)


def merge_entries(
    load: LoadTransaction, entries: DataFrame, entry_count: int
) -> ChangeSet:
    """Upsert the last valid entry per product, type and URL. ``entry_count`` is an upper bound."""
    table = DIM_RECOMMENDATIONS
    valid_df = entries.filter("reason IS NULL").select(
        F.col("resolved_key").alias("product_key"),
        F.col("run_date").alias("recommendation_date"),
        *(strip_white_space(name).alias(name) for name in ENTRY_FIELDS),
        arrival_position("run_date", "file_id", "note_no", "entry_no"),
    )
    source_df = deduplicate_keep_last(valid_df, table.natural_key, table.attributes)
    return load.merge(
        table, source_df, KeySet(valid_df.select(table.match_key), entry_count)
    )


def merge_documents(
    load: LoadTransaction, documents: DataFrame
) -> RecommendationLoadReport:
    """Merge the documents' valid entries and quarantine the rest."""
    entries = stage_validated_entries(load, documents)
    load.record(REJECTED_ENTRIES, entries.filter("reason IS NOT NULL"))
    counts_by_reason = dict(entries.groupBy("reason").count().collect())
    valid_count = counts_by_reason.pop(None, 0)
    changes = merge_entries(load, entries, valid_count)
    log.info("%d entries submitted, skipped: %s", valid_count, counts_by_reason)
    return RecommendationLoadReport(valid_count, counts_by_reason, changes.counts)


def load_recommendations(
    documents: DataFrame, warehouse: Warehouse, out_of_order: bool = False
) -> RecommendationLoadReport:
    """Load documents from any number of runs atomically. The load is idempotent."""
    with LoadTransaction(warehouse, out_of_order) as load:
        report = merge_documents(load, documents)
        load.publish()
        return report


def load_note_exports(
    spark: SparkSession,
    exports: str,
    location: str,
    load_date: date | None = None,
    json_lines: bool = False,
) -> RecommendationLoadReport:
    """Load a folder or archive of JSON files as one run dated ``load_date`` (today by default).

    Each file contains one array of documents or, with ``json_lines``, one document per line.
    """
    with LoadTransaction(Warehouse.open(spark, location)) as load:
        files = (read_note_lines if json_lines else read_note_files)(
            spark, exports, load.scratch
        )
        documents, unreadable_df = land_note_files(files, load.scratch.new_path())
        load.record(UNREADABLE_FILES, unreadable_df)
        unreadable_count_future = load.before_publishing(unreadable_df.count)
        position = F.col("record_no" if json_lines else "document_no").cast(BIGINT)
        run_cols = {"run_date": F.lit(load_date or date.today()), "note_no": position}
        report = merge_documents(load, documents.withColumns(run_cols))
        load.publish()
        return replace(report, files_unreadable=unreadable_count_future.result())
