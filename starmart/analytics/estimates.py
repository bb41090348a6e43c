"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import ORDER_FEED
from starmart.operators.star import read_order_lines, summarize, with_attributes
from starmart.sources.scratch import save
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Snapshot, Warehouse

# A HyperLogLog sketch of 2**15 buckets takes at most 32 KB and has a standard error near 0.6%.
SKETCH_BITS = 15

HEAVY_KEY_COLUMNS = ("customer_id", "product_id", "postal_code")


def build_monthly_sketches(snapshot: Snapshot) -> DataFrame:
    """Return line counts and mergeable order and customer sketches per month and category."""
    group_keys = ["year", "month_num", "category"]
    return (
        with_attributes(read_order_lines(snapshot), snapshot, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
        )
    )


def approx_distinct_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save monthly sketches and merge them to estimate distinct orders and customers.

    Returns a cube over year and category, where null marks a subtotal or the grand total.
    """
    sketches_df = save(build_monthly_sketches(Warehouse.open(spark, source)), target)
    return sketches_df.cube("year", "category").agg(
        F.sum("lines").alias("lines"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("orders", "customers")
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 of order value per region, with a rank error of at most 0.02%."""
    return (
        summarize(
            Warehouse.open(spark, source), ["region", "order_id"], ["total_sales"]
        )
        .groupBy("region")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("total_sales", [0.5, 0.9, 0.99], 5000).alias("values"),
        )
        .selectExpr(
            "region",
            "orders",
            "values[0] AS p50",
            "values[1] AS p90",
            "values[2] AS p99",
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, min_share: float = 0.0075
) -> DataFrame:
    """Find customer IDs, product IDs and postal codes on at least ``min_share`` of feed lines.

    A frequent-items sketch yields about ``1 / min_share`` candidates per column without missing a
    heavy hitter. Only those candidates are counted, so the many rare keys are never shuffled.
    """
    keys_df = (
        read_table(spark, source, ORDER_FEED).select(*HEAVY_KEY_COLUMNS).fillna("")
    )
    candidates = keys_df.freqItems(HEAVY_KEY_COLUMNS, min_share).first()
    candidate_columns = {
        name: F.when(F.col(name).isin(values), F.col(name))
        for name, values in zip(HEAVY_KEY_COLUMNS, candidates)
    }
    return (
        keys_df.withColumns(candidate_columns)
        .unpivot([], list(HEAVY_KEY_COLUMNS), "column_name", "key_value")
        .filter("key_value != ''")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_lines"))
        .filter(F.col("approx_lines") >= min_share * keys_df.count())
    )
