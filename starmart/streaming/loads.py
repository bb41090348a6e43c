"""Streaming versions of the order and recommendation loads.

Each micro-batch is one atomic load. Rows are tracked by their source feed offset, so a late or
replayed batch cannot overwrite newer values, and no watermark is needed to drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.model import DIM_RECOMMENDATIONS, MEASURES, ORDER_FEED, PRODUCT_NOTES
from starmart.operators.star import read_order_lines, with_attributes
from starmart.plans.orders import load_orders
from starmart.plans.recommendations import load_recommendations
from starmart.sources.tables import read_for_parsing, read_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inbox import LandingZone, replay_archive


def follow_orders(inbox: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that upserts incoming order lines into the dimension and fact tables."""

    def process_batch(
        batch_df: DataFrame, _: int, current_warehouse: Warehouse
    ) -> None:
        load_orders(batch_df, current_warehouse, out_of_order=True)

    return inbox.follow(ORDER_FEED, warehouse, "orders", process_batch)


def follow_recommendations(inbox: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that merges incoming product documents into the recommendations table."""

    def process_batch(
        batch_df: DataFrame, _: int, current_warehouse: Warehouse
    ) -> None:
        load_recommendations(batch_df, current_warehouse, out_of_order=True)

    return inbox.follow(PRODUCT_NOTES, warehouse, "recommendations", process_batch)


def stream_order_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the order feed into a warehouse clone; return fact rows with their main attributes."""
    feed = read_for_parsing(spark, source, ORDER_FEED)
    clone = replay_archive(
        feed, "line_no", follow_orders, Warehouse.open(spark, source).clone(target)
    )
    key_cols = [
        "source_row_id",
        "order_line_key",
        "order_id",
        "order_date_key",
        "ship_date_key",
    ]
    customer_cols = ["customer_id", "segment"]
    product_cols = ["product_id", "product_name", "sub_category"]
    shipping_cols = ["postal_code", "city", "region", "ship_mode"]
    attributes = [*customer_cols, *product_cols, *shipping_cols]
    lines_df = with_attributes(
        read_order_lines(clone), clone, attributes, how="left", measure=True
    )
    return lines_df.select(*key_cols, *attributes, *MEASURES)


def stream_recommendation_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the product documents into a warehouse clone; return the recommendations."""
    docs_df = read_table(spark, source, PRODUCT_NOTES)
    clone = Warehouse.open(spark, source).clone(target)
    return replay_archive(docs_df, "note_no", follow_recommendations, clone).read(
        DIM_RECOMMENDATIONS
    )
