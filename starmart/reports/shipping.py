"""Shipping lead time and backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.model import DIM_DATE, DIM_SHIP_MODE
from starmart.operators.star import summarize
from starmart.operators.unions import union_all
from starmart.sources.warehouse import Warehouse


def _percentile(percent: int) -> Column:
    """Return the nearest-rank percentile of ``days_to_ship`` from a cumulative histogram."""
    return F.expr(
        f"min(days_to_ship) FILTER (WHERE at_or_below * 100 >= all_lines * {percent})"
    )


def ship_mode_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, median, 95th percentile and maximum days to ship by ship mode and region.

    The percentiles are exact, computed from a histogram with one row per ``days_to_ship`` value.
    """
    group_cols = ["ship_mode", "region"]
    histogram = summarize(
        Warehouse.open(spark, source), [*group_cols, "days_to_ship"], ["lines"]
    )
    group_window = Window.partitionBy(*group_cols)
    return (
        histogram.select(
            "*",
            F.sum("lines")
            .over(group_window.orderBy("days_to_ship"))
            .alias("at_or_below"),
            F.sum("lines").over(group_window).alias("all_lines"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(if(days_to_ship < 0, lines, 0)) AS negative_lines"),
            F.expr("sum(days_to_ship * lines) / sum(lines) AS avg_days"),
            _percentile(50).alias("median_days"),
            _percentile(95).alias("p95_days"),
            F.expr("max(days_to_ship) AS max_days"),
        )
    )


def daily_shipping_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return lines placed, lines shipped and the end-of-day backlog by calendar day and ship mode.

    A line enters the backlog on its order date and leaves on a later ship date, so the backlog is a
    running sum of daily deltas and needs no range join between lines and dates.
    """
    star = Warehouse.open(spark, source)
    group_cols = ["ship_mode", "order_date_key", "ship_date_key"]
    totals = summarize(star, group_cols, ["lines", "total_sales"])
    events = totals.withColumn(
        "waits", F.expr("int(ship_date_key > order_date_key)")
    ).selectExpr(
        "ship_mode",
        """stack(2, order_date_key, lines, 0L, waits * lines, waits * total_sales,
                    ship_date_key, 0L, lines, -waits * lines, -waits * total_sales)
           AS (date_key, placed_lines, shipped_lines, open_lines, open_sales)""",
    )
    # Ship modes are a small, fixed set. Emit a row for each, even on days with no activity.
    ship_modes = star.read(DIM_SHIP_MODE).agg(F.collect_set("ship_mode")).scalar()
    date_spine = star.read(DIM_DATE).select(
        "date_key",
        F.explode(ship_modes).alias("ship_mode"),
        F.lit(True).alias("in_calendar"),
    )
    count_cols = ["placed_lines", "shipped_lines", "open_lines"]
    window = Window.partitionBy("ship_mode").orderBy("date_key")
    return (
        union_all([events, date_spine])
        .groupBy("date_key", "ship_mode")
        .agg(
            *(F.sum(name).alias(name) for name in (*count_cols, "open_sales")),
            F.max("in_calendar").alias("in_calendar"),
        )
        .withColumns(
            {name: F.sum(name).over(window) for name in ("open_lines", "open_sales")}
        )
        .filter("in_calendar")
        .select(
            "date_key",
            "ship_mode",
            *count_cols,
            money("open_sales").alias("open_sales"),
        )
        .fillna(0, count_cols)
    )
