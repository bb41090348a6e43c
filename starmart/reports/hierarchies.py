"""Rollups and cubes over the dimension hierarchies.

Distinct order and customer counts are non-additive, so they are computed separately at each level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import required_columns
from starmart.model import CATEGORY_PATH
from starmart.operators.grouping import cube, rollup
from starmart.operators.star import read_order_lines, summarize, with_attributes
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Snapshot, Warehouse

GEOGRAPHY_PATH = ("country", "region", "state", "city", "postal_code")


def _materialize_joined_lines(
    snapshot: Snapshot,
    group_columns: Sequence[str],
    metric_names: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Materialize only the required columns, since sums and distinct counts each scan them."""
    lines_df = with_attributes(read_order_lines(snapshot), snapshot, group_columns)
    return scratch.materialize(
        lines_df.select(*group_columns, *required_columns(metric_names))
    )


def geography_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate lines, orders, sales and profit at every level from postal code to grand total."""
    snapshot = Warehouse.open(spark, source)
    metric_names = ["lines", "orders", "total_sales", "total_profit"]
    with ScratchDir(spark) as scratch:
        lines_df = _materialize_joined_lines(
            snapshot, GEOGRAPHY_PATH, metric_names, scratch
        )
        return save(rollup(lines_df, GEOGRAPHY_PATH, metric_names))


def product_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up from product to grand total, with each node's share of its parent's sales.

    Products have high cardinality, so they are aggregated separately from the small category rollup.
    """
    snapshot = Warehouse.open(spark, source)
    metric_names = ["orders", "units", "total_sales", "total_profit"]
    products_df = with_attributes(
        summarize(snapshot, ["product_key"], metric_names), snapshot, CATEGORY_PATH
    )
    with ScratchDir(spark) as scratch:
        lines_df = _materialize_joined_lines(
            snapshot, CATEGORY_PATH, metric_names, scratch
        )
        category_rollup_df = scratch.materialize(
            rollup(lines_df, CATEGORY_PATH, metric_names)
        )
        return save(
            _with_shares_of_parents(category_rollup_df, products_df, metric_names)
        )


def _with_shares_of_parents(
    category_rollup_df: DataFrame, products_df: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    nodes_df = union_all(
        [
            category_rollup_df,
            products_df.withColumn("depth", F.lit(len(CATEGORY_PATH) + 1)),
        ]
    )
    is_parent = F.expr("""
        parent.depth = node.depth - 1
        AND parent.category <=> if(node.depth > 1, node.category, NULL)
        AND parent.sub_category <=> if(node.depth > 2, node.sub_category, NULL)
    """)
    return (
        nodes_df.select("depth", *CATEGORY_PATH, "product_key", *metric_names)
        .alias("node")
        .join(category_rollup_df.alias("parent"), is_parent, "left")
        .selectExpr(
            "node.*",
            "try_divide(double(node.total_sales), double(parent.total_sales)) AS share_of_parent",
        )
    )


def segment_region_category_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a cube of the standard metrics by segment, region and category; null means all values."""
    snapshot = Warehouse.open(spark, source)
    group_columns = ["segment", "region", "category"]
    count_metrics = ["lines", "orders", "customers"]
    financial_metrics = [
        "total_sales",
        "total_profit",
        "avg_discount_pct",
        "profit_margin_pct",
    ]
    with ScratchDir(spark) as scratch:
        lines_df = _materialize_joined_lines(
            snapshot, group_columns, count_metrics + financial_metrics, scratch
        )
        return save(
            cube(lines_df, group_columns, count_metrics + financial_metrics), target
        )
