"""Forecast a year of monthly sales from trend and seasonality.

A weighted mean and slope are fitted per sub-category and calendar month over the years since sales
began. The forecast is that seasonal level, adjusted by the relative slope. The model runs on one
row per sub-category and month, regardless of the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.model import CATEGORY_PATH
from starmart.operators.star import summarize
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse

_CATEGORY_MONTH_KEYS = [*CATEGORY_PATH, "month_num"]

# Seasonality and growth per sub-category are noisy, so most weight goes to the pooled estimates.
_OWN_SEASON, _OWN_GROWTH = 0.2, 0.3

# Exponential decay factor applied to an observation's weight for each year of age.
_YEARLY_DECAY = 0.8

# A month's influence on the fit saturates when its deviation from the calendar month's median
# reaches about this multiple of typical monthly sales.
_HUBER_SCALE = 5


def _build_monthly_history(history_df: DataFrame, year: int) -> DataFrame:
    """Return zero-filled monthly sales from the first sale up to ``year``, with ``age`` in years."""
    history_df = history_df.withColumn("month", F.expr("year * 12 + month_num - 1"))
    first_month = history_df.agg(F.min("month")).scalar()
    return (
        history_df.select(*CATEGORY_PATH)
        .distinct()
        .withColumn("month", F.explode(F.sequence(first_month, F.lit(year * 12 - 1))))
        .join(history_df, [*CATEGORY_PATH, "month"], "left")
        .selectExpr(
            *CATEGORY_PATH,
            "smallint(pmod(month, 12) + 1) AS month_num",
            f"double({year} - floor(month / 12)) AS age",
            f"pow({_YEARLY_DECAY}, age) AS weight",
            "double(coalesce(total_sales, 0)) AS sales",
        )
    )


def _dampen_outliers(monthly_df: DataFrame) -> DataFrame:
    """Apply the pseudo-Huber influence function to sales so a huge order cannot dominate the fit.

    The function is smooth and strictly increasing, so no month is discarded or hard-clipped.
    """
    median_sales = F.median("sales").over(Window.partitionBy(_CATEGORY_MONTH_KEYS))
    median_nonzero_sales = F.median(F.expr("abs(nullif(sales, 0))")).over(
        Window.partitionBy(*CATEGORY_PATH)
    )
    scale = _HUBER_SCALE * F.greatest(
        F.abs(median_sales), F.coalesce(median_nonzero_sales, F.lit(1.0))
    )
    residual = F.col("sales") - median_sales
    return monthly_df.withColumn(
        "sales", median_sales + residual / F.hypot(F.lit(1.0), residual / scale)
    )


def _fit_monthly_trends(history_df: DataFrame, year: int) -> DataFrame:
    """Fit a weighted least-squares line per calendar month: ``level`` and slope ``rise / run``."""
    slope_numerator = "level * sum(weight * age) - sum(weight * age * sales)"
    slope_denominator = "sum(weight * age * age) - mean_age * sum(weight * age)"
    trends_df = (
        _dampen_outliers(_build_monthly_history(history_df, year))
        .groupBy(_CATEGORY_MONTH_KEYS)
        .agg(
            F.expr("sum(weight * sales) / sum(weight) AS level"),
            F.expr("sum(weight * age) / sum(weight) AS mean_age"),
            F.expr(f"if(count(*) > 1, {slope_numerator}, 0) AS rise"),
            F.expr(f"if(count(*) > 1, {slope_denominator}, 0) AS run"),
        )
    )
    sub_categories_df = history_df.select(*CATEGORY_PATH).distinct()
    all_months_df = sub_categories_df.withColumn(
        "month_num", F.expr("explode(sequence(1S, 12S))")
    )
    return all_months_df.join(trends_df, _CATEGORY_MONTH_KEYS, "left")


def _blend(
    group_estimate: Column, pooled_estimate: Column, group_weight: float
) -> Column:
    pooled_estimate = F.coalesce(pooled_estimate, group_estimate, F.lit(0.0))
    return (
        group_weight * F.coalesce(group_estimate, pooled_estimate)
        + (1 - group_weight) * pooled_estimate
    )


def forecast_year(monthly_df: DataFrame, year: int, scratch: ScratchDir) -> DataFrame:
    """Return twelve months of ``forecast_sales`` per sub-category, using totals before ``year``."""
    trends_df = scratch.materialize(
        _fit_monthly_trends(monthly_df.filter(F.col("year") < year), year)
    )
    group_window = Window.partitionBy(*CATEGORY_PATH)
    month_window = Window.partitionBy("month_num")
    mean_level = F.avg("level")
    growth_numerator = F.sum("rise")
    growth_denominator = F.sum(F.expr("run * abs(level)"))

    pooled_seasonality = F.try_divide(
        mean_level.over(month_window), trends_df.agg(mean_level).scalar()
    )
    pooled_level = mean_level.over(group_window) * F.coalesce(
        pooled_seasonality, F.lit(1.0)
    )
    level = _blend(F.col("level"), pooled_level, _OWN_SEASON)

    group_growth = F.try_divide(
        growth_numerator.over(group_window), growth_denominator.over(group_window)
    )
    pooled_growth = trends_df.agg(
        F.try_divide(growth_numerator, growth_denominator)
    ).scalar()
    growth = _blend(group_growth, pooled_growth, _OWN_GROWTH) * F.expr(
        "coalesce(mean_age, 1)"
    )

    forecast = level * F.greatest(1 + growth, F.lit(0.0))
    return trends_df.select(
        *_CATEGORY_MONTH_KEYS, F.round(forecast, 4).alias("forecast_sales")
    )


def monthly_sales_forecast(
    spark: SparkSession, source: str, year: int = 2017
) -> DataFrame:
    """Return forecast and actual sales per sub-category for each month of ``year``."""
    warehouse = Warehouse.open(spark, source)
    with ScratchDir(spark) as scratch:
        monthly_df = scratch.materialize(
            summarize(warehouse, [*_CATEGORY_MONTH_KEYS, "year"], ["total_sales"])
        )
        return save(
            forecast_year(monthly_df, year, scratch)
            .join(
                monthly_df.filter(F.col("year") == year), _CATEGORY_MONTH_KEYS, "left"
            )
            .select(
                *_CATEGORY_MONTH_KEYS,
                money("total_sales").alias("actual_sales"),
                "forecast_sales",
            )
        )
