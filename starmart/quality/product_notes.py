"""Audit product key resolution and rejected entries in the collector's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import DIM_PRODUCT, PRODUCT_NOTES
from starmart.plans.recommendations import (
    REJECTED_ENTRIES,
    validate_entries,
    build_name_key_map,
    resolve_products,
)
from starmart.sources.scratch import save
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


def _read_resolved_documents(spark: SparkSession, source: str) -> DataFrame:
    products_df = Warehouse.open(spark, source).read(DIM_PRODUCT)
    return resolve_products(read_table(spark, source, PRODUCT_NOTES), products_df)


def product_name_key_map(spark: SparkSession, source: str) -> DataFrame:
    """Return each product name's resolved key and the number of products sharing that name."""
    return build_name_key_map(Warehouse.open(spark, source).read(DIM_PRODUCT))


def note_key_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Report how each document's product was resolved and flag mismatches with the stored name."""
    return _read_resolved_documents(spark, source).selectExpr(
        "note_no",
        "outcome",
        "resolved_key",
        "coalesce(product_name != stored_name, false) AS name_differs",
        "coalesce(array_size(recommendations), 0) AS entries",
    )


def recommendation_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write rejected entries with their raw values and return their positions and reasons."""
    entries_df = validate_entries(_read_resolved_documents(spark, source))
    rejected_df = save(
        entries_df.filter("reason IS NOT NULL").select(REJECTED_ENTRIES.columns), target
    )
    return rejected_df.select("note_no", "entry_no", "run_date", "reason")


def recommendation_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the documents and entries read, and the entries skipped or submitted, per run."""
    metric_conditions = {
        "entries": "true",
        "skipped_unresolved": "reason = 'unresolved_product'",
        "skipped_unknown_key": "reason = 'unknown_key'",
        "skipped_blank": "startswith(reason, 'blank')",
        "submitted": "reason IS NULL",
    }
    count_exprs = [
        f"count_if(entry_no > 0 AND {condition}) AS {name}"
        for name, condition in metric_conditions.items()
    ]
    key_columns = ["submitted_key", "trimmed.recommendation_type", "trimmed.source_url"]
    return (
        validate_entries(_read_resolved_documents(spark, source), keep_empty=True)
        .withColumn("submitted_key", F.expr("nvl2(reason, NULL, resolved_key)"))
        .groupBy("run_date")
        .agg(
            F.expr("count_if(entry_no <= 1) AS documents"),
            *map(F.expr, count_exprs),
            F.count_distinct(*key_columns).alias("distinct_rows"),
        )
    )
