"""Sales trend reports. Windows run at daily or monthly grain, never over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.metrics import money, percent_sql
from starmart.model import MONEY_TOTAL
from starmart.operators.star import read_order_lines, summarize, with_attributes
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse


def monthly_sales_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales, year-to-date sales and year-over-year growth for each category."""
    star = Warehouse.open(spark, source)
    monthly_sales = summarize(star, ["category", "year", "month_num"], ["total_sales"])
    ytd_window = Window.partitionBy("category", "year").orderBy("month_num")
    same_month_window = Window.partitionBy("category", "month_num").orderBy(
        F.expr("int(year)")
    )
    prior_year_window = same_month_window.rangeBetween(-1, -1)
    growth_sql = percent_sql("total_sales - prior_year_sales", "prior_year_sales")
    return monthly_sales.select(
        "*",
        F.sum("total_sales").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_sales"),
        F.max("total_sales").over(prior_year_window).alias("prior_year_sales"),
    ).withColumn("growth_pct", F.expr(growth_sql))


def rolling_sales(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    """Return rolling sales, distinct orders and distinct customers by region and order date.

    The window covers the last ``days`` days. Each metric is a running sum of deltas, emitted as
    values enter and leave the window, which avoids exploding each line into every window it is in.
    """
    star = Warehouse.open(spark, source)
    lines = with_attributes(read_order_lines(star), star, ["region", "full_date"])
    lines = lines.selectExpr(
        "region", "full_date AS order_date", "order_id", "customer_key", "sales"
    )
    with ScratchDir(spark) as scratch:
        return save(_rolling_totals(scratch.materialize(lines), days))


def _rolling_totals(lines: DataFrame, days: int) -> DataFrame:
    sales_deltas = (
        lines.groupBy("region", "order_date")
        .agg(F.sum("sales").alias("sales"))
        .selectExpr(
            "region",
            f"stack(2, order_date, sales, sales, date_add(order_date, {days}), -sales, NULL)"
            " AS (order_date, sales, day_sales)",
        )
    )
    deltas = [
        sales_deltas,
        _presence_deltas(lines, "order_id", days).withColumnRenamed("step", "orders"),
        _presence_deltas(lines, "customer_key", days).withColumnRenamed(
            "step", "customers"
        ),
    ]
    window = Window.partitionBy("region").orderBy("order_date")
    return (
        union_all(deltas)
        .groupBy("region", "order_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("day_sales", "sales", "orders", "customers")
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(window)
                for name in ("sales", "orders", "customers")
            }
        )
        .filter("day_sales IS NOT NULL")
        .select(
            "region",
            "order_date",
            money("day_sales").alias("day_sales"),
            money("sales").alias(f"sales_{days}d"),
            F.col("orders").alias(f"orders_{days}d"),
            F.col("customers").alias(f"customers_{days}d"),
        )
    )


def _presence_deltas(lines: DataFrame, key_col: str, days: int) -> DataFrame:
    """Emit +1 on each date a key occurs, and -1 when it recurs or expires, whichever is first."""
    key_window = Window.partitionBy("region", key_col).orderBy("order_date")
    end_date = F.least(
        F.lead("order_date").over(key_window), F.date_add("order_date", days)
    )
    return (
        lines.select("region", key_col, "order_date")
        .distinct()
        .withColumn("until", end_date)
        .selectExpr(
            "region", "stack(2, order_date, 1, until, -1) AS (order_date, step)"
        )
    )
