"""Customer lifetime value and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics, money
from starmart.model import DIM_CUSTOMER
from starmart.operators.numbering import number_rows
from starmart.operators.star import read_order_lines, pre_aggregate, with_attributes
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse


def customer_value_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers by lifetime sales, with cumulative sales in rank order."""
    snapshot = Warehouse.open(spark, source)
    activity_df = (
        read_order_lines(snapshot)
        .groupBy("customer_key")
        .agg(
            *metrics("orders", "total_sales", "total_profit"),
            F.max("order_date_key").alias("last_order_date_key"),
        )
    )
    customers_df = (
        snapshot.read(DIM_CUSTOMER)
        .join(activity_df, "customer_key", "left")
        .select(
            "customer_key",
            "customer_id",
            "segment",
            F.expr("coalesce(orders, 0) AS orders"),
            money("total_sales").alias("total_sales"),
            money("total_profit").alias("total_profit"),
            "last_order_date_key",
        )
    )
    sort_order = [F.desc("total_sales"), "customer_key"]
    running_sums = {"cumulative_sales": "total_sales"}
    with ScratchDir(spark) as scratch:
        ranked_df = number_rows(
            customers_df, sort_order, "sales_rank", scratch, running_sums
        )
        return save(ranked_df.withColumn("cumulative_sales", money("cumulative_sales")))


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order."""
    snapshot = Warehouse.open(spark, source)
    lines_df = with_attributes(read_order_lines(snapshot), snapshot, ["full_date"])
    lines_df = lines_df.withColumn("month", F.trunc("full_date", "month"))
    # Pre-aggregate to limit skew: each customer's window partition has at most one row per month.
    monthly_activity_df = pre_aggregate(lines_df, ["customer_key", "month"])
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_activity_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"), *metrics("total_sales"))
        .select(
            "cohort_month",
            "months_since",
            F.first("active_customers").over(cohort_window).alias("cohort_customers"),
            "active_customers",
            "total_sales",
        )
        .withColumn("retention", F.expr("active_customers / cohort_customers"))
    )
