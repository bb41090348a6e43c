"""Order-level and line-level extracts for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics
from starmart.model import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SHIP_MODE,
    MEASURES,
)
from starmart.operators.star import read_order_lines, with_attributes
from starmart.sources.scratch import resolve_output_dir
from starmart.sources.warehouse import Warehouse

# Maps calendar attributes to their column names in the denormalized export.
_CALENDAR_COLUMNS = {
    "full_date": "order_date",
    "year": "order_year",
    "week_of_year": "order_week",
    "ship_full_date": "ship_date",
    "ship_is_weekend": "ships_on_weekend",
}


def star_wide_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write denormalized order lines with their dimension attributes, partitioned by order year.

    Recommendations are excluded because the one-to-many join would inflate product sales.
    """
    snapshot = Warehouse.open(spark, source)
    dimensions = (DIM_SHIP_MODE, DIM_CUSTOMER, DIM_PRODUCT, DIM_GEOGRAPHY)
    attributes = [
        *_CALENDAR_COLUMNS,
        *(name for dim in dimensions for name in dim.columns[1:]),
    ]
    wide_df = (
        with_attributes(read_order_lines(snapshot), snapshot, attributes)
        .select("order_line_key", "order_id", *attributes, *MEASURES, "days_to_ship")
        .withColumnsRenamed(_CALENDAR_COLUMNS)
    )
    output_dir = resolve_output_dir(spark, target)
    wide_df.write.partitionBy("order_year").parquet(output_dir)
    return spark.read.schema(wide_df.schema).parquet(output_dir).select(wide_df.columns)


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per order, taking customer and order date from the line with the lowest row ID.

    Products are counted separately. With two distinct counts in one aggregation, Spark would expand
    each line into three rows, each with slots for all the totals.
    """
    lines_by_order = read_order_lines(Warehouse.open(spark, source)).groupBy("order_id")
    metric_names = ["units", "total_sales", "total_profit"]
    detail_exprs = {
        "customer_key": F.min_by("customer_key", "source_row_id"),
        "order_date_key": F.min_by("order_date_key", "source_row_id"),
        "last_ship_date_key": F.max("ship_date_key"),
        "shipments": F.count_distinct("ship_date_key"),
    }
    aliased_exprs = (expr.alias(name) for name, expr in detail_exprs.items())
    totals_df = lines_by_order.agg(*aliased_exprs, *metrics("lines", *metric_names))
    product_counts_df = lines_by_order.agg(F.count_distinct("product_key")).toDF(
        "counted_id", "products"
    )
    return totals_df.join(product_counts_df, F.expr("order_id <=> counted_id")).select(
        "order_id", *detail_exprs, "lines", "products", *metric_names
    )
