"""Reports for the eight standard business questions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics
from starmart.model import CATEGORY_PATH, PRODUCT_COLUMNS
from starmart.operators.star import (
    read_order_lines,
    placed_between,
    shipped_between,
    summarize,
)
from starmart.operators.unions import union_all
from starmart.sources.warehouse import Warehouse

# Default year for comparing placed and shipped orders.
COMPARISON_YEAR = 2016


def total_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return the sum of stored sales amounts across all order lines."""
    return summarize(Warehouse.open(spark, source), [], ["total_sales"]).toDF(
        "total_revenue"
    )


def discount_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the unweighted mean discount percentage per category, highest first."""
    summary_df = summarize(
        Warehouse.open(spark, source), ["category"], ["avg_discount_pct"]
    )
    return summary_df.orderBy(F.desc("avg_discount_pct"), "category")


def region_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return sales, profit and margin per region, highest sales first."""
    metric_names = ["total_sales", "total_profit", "profit_margin_pct"]
    summary_df = summarize(Warehouse.open(spark, source), ["region"], metric_names)
    return summary_df.orderBy(F.desc("total_sales"), "region")


def sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return sales and distinct order counts per order year, earliest first."""
    summary_df = summarize(
        Warehouse.open(spark, source), ["year"], ["total_sales", "orders"]
    )
    return summary_df.orderBy("year")


def top_products(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by sales, with their units and profit."""
    return (
        summarize(
            Warehouse.open(spark, source),
            PRODUCT_COLUMNS,
            ["total_sales", "units", "total_profit"],
        )
        .withColumnRenamed("units", "total_units")
        .orderBy(F.desc("total_sales"), *PRODUCT_COLUMNS)
        .limit(count)
    )


def total_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct orders rather than order lines."""
    return summarize(Warehouse.open(spark, source), [], ["orders"]).toDF("total_orders")


def loss_making_subcategories(spark: SparkSession, source: str) -> DataFrame:
    """Return sub-categories with negative total profit, largest loss first."""
    metric_names = ["total_profit", "total_sales", "orders"]
    return (
        summarize(Warehouse.open(spark, source), CATEGORY_PATH, metric_names)
        .filter("total_profit < 0")
        .orderBy("total_profit", *CATEGORY_PATH)
    )


def placed_vs_shipped(
    spark: SparkSession, source: str, year: int = COMPARISON_YEAR
) -> DataFrame:
    """Return a year's totals by order date and by ship date. A line can count in both rows."""
    lines_df = read_order_lines(Warehouse.open(spark, source))
    return union_all(
        filter_by_date(lines_df, date(year, 1, 1), date(year, 12, 31)).agg(
            F.lit(f"{basis} in {year}").alias("basis"),
            *metrics("orders", "units", "total_sales", "total_profit"),
        )
        for basis, filter_by_date in (
            ("Placed", placed_between),
            ("Shipped", shipped_between),
        )
    )
