"""Reports on web-sourced product notes: sales with notes, coverage gaps and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.functions.text import concat_matching_names, url_host
from starmart.model import DIM_PRODUCT, DIM_RECOMMENDATIONS, RECOMMENDATION_TYPES
from starmart.operators.numbering import number_rows
from starmart.operators.star import summarize
from starmart.sources.scratch import ScratchDir, resolve_output_dir, save
from starmart.sources.warehouse import Warehouse


def latest_note(kind: str) -> str:
    """Build a SQL aggregate, aliased to ``kind``, for the latest recommendation text of that type."""
    latest_text_sql = (
        "max_by(recommendation_text, struct(recommendation_date, recommendation_key))"
    )
    return f"{latest_text_sql} FILTER (WHERE recommendation_type = '{kind}') AS {kind}"


def product_sales_with_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return all products with their sales and the latest note of each type.

    Sales and notes are each aggregated to one row per product first to avoid join fan-out.
    """
    snapshot = Warehouse.open(spark, source)
    sales_df = summarize(snapshot, ["product_key"], ["total_sales", "total_profit"])
    notes_df = (
        snapshot.read(DIM_RECOMMENDATIONS)
        .groupBy("product_key")
        .agg(
            F.count("*").alias("notes"),
            *map(F.expr, map(latest_note, RECOMMENDATION_TYPES)),
        )
    )
    return (
        snapshot.read(DIM_PRODUCT)
        .join(sales_df, "product_key", "left")
        .join(notes_df, "product_key", "left")
        .select(
            "product_key",
            "product_name",
            money("total_sales").alias("total_sales"),
            money("total_profit").alias("total_profit"),
            F.expr("coalesce(notes, 0) AS recommendations"),
            *RECOMMENDATION_TYPES,
        )
    )


def enrichment_worklist(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return sold products missing at least one note type, prioritized by highest sales.

    The worklist is also written to ``target`` as JSON Lines for the collector.
    """
    snapshot = Warehouse.open(spark, source)
    note_types = RECOMMENDATION_TYPES
    coverage_df = (
        snapshot.read(DIM_RECOMMENDATIONS)
        .groupBy("product_key")
        .agg(
            *(
                F.expr(f"any(recommendation_type = '{kind}') AS {kind}")
                for kind in note_types
            )
        )
    )
    missing_types = concat_matching_names(
        {kind: F.expr(f"{kind} IS NOT TRUE") for kind in note_types}
    )
    incomplete_products_df = (
        snapshot.read(DIM_PRODUCT)
        .join(summarize(snapshot, ["product_key"], ["total_sales"]), "product_key")
        .join(coverage_df, "product_key", "left")
        .select(
            "product_key",
            "product_name",
            missing_types.alias("missing_types"),
            "total_sales",
        )
        .filter("missing_types != ''")
    )
    sort_order = [F.desc("total_sales"), "product_key"]
    with ScratchDir(spark) as scratch:
        worklist_df = save(
            number_rows(incomplete_products_df, sort_order, "priority", scratch)
        )
    worklist_df.write.json(resolve_output_dir(spark, target))
    return worklist_df


def recommendation_source_hosts(spark: SparkSession, source: str) -> DataFrame:
    """Return note, product and URL counts and the date range for each source host."""
    return (
        Warehouse.open(spark, source)
        .read(DIM_RECOMMENDATIONS)
        .groupBy(url_host("source_url").alias("host"))
        .agg(
            F.count("*").alias("recommendations"),
            F.count_distinct("product_key").alias("products"),
            F.count_distinct("source_url").alias("urls"),
            F.min("recommendation_date").alias("oldest_date"),
            F.max("recommendation_date").alias("newest_date"),
        )
    )
