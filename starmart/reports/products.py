"""Product sales and profitability reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.model import PRODUCT_COLUMNS
from starmart.operators.numbering import number_rows
from starmart.operators.star import read_order_lines, summarize
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse


def discount_profitability(spark: SparkSession, source: str) -> DataFrame:
    """Return margin and loss-making line counts by sub-category and discount rate."""
    snapshot = Warehouse.open(spark, source)
    return summarize(
        snapshot,
        ["category", "sub_category", "rate"],
        [
            "lines",
            "loss_lines",
            "units",
            "total_sales",
            "total_profit",
            "profit_margin_pct",
        ],
        read_order_lines(snapshot).withColumn("rate", F.col("discount")),
    ).withColumnRenamed("rate", "discount")


def top_products_by_region(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by sales for each region and order year.

    Spark applies the rank limit within each task before the window shuffle, so no single task
    receives all the rows of a large region.
    """
    partition_columns = ["region", "year"]
    metric_names = ["total_sales", "units", "total_profit"]
    sales_window = Window.partitionBy(*partition_columns).orderBy(
        F.desc("total_sales"), *PRODUCT_COLUMNS
    )
    return (
        summarize(
            Warehouse.open(spark, source),
            [*partition_columns, *PRODUCT_COLUMNS],
            metric_names,
        )
        .select(
            *partition_columns,
            F.row_number().over(sales_window).alias("sales_rank"),
            *PRODUCT_COLUMNS,
            *metric_names,
        )
        .filter(F.col("sales_rank") <= count)
        .withColumnRenamed("units", "total_units")
    )


def unprofitable_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return products with zero or negative profit by overall sales rank; ties share a rank."""
    metric_names = ["total_sales", "total_profit", "avg_discount_pct"]
    with ScratchDir(spark) as scratch:
        products_df = scratch.materialize(
            summarize(Warehouse.open(spark, source), PRODUCT_COLUMNS, metric_names)
        )
        tie_counts_df = products_df.groupBy("total_sales").agg(
            F.count("*").alias("tied")
        )
        ranks_df = number_rows(
            tie_counts_df,
            [F.desc("total_sales")],
            "level",
            scratch,
            running_sums={"at_or_above": "tied"},
        ).selectExpr("total_sales", "at_or_above - tied + 1 AS sales_rank")
        unprofitable_df = products_df.filter("total_profit <= 0").join(
            ranks_df, "total_sales"
        )
        ranked_df = save(
            unprofitable_df.select(*PRODUCT_COLUMNS, "sales_rank", *metric_names)
        )
    return ranked_df.orderBy("sales_rank", *PRODUCT_COLUMNS)
