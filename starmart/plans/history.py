"""Reconstruct the attribute history that an SCD Type 1 dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.model import DIM_CUSTOMER, FACT_ORDER_LINES, ORDER_FEED, StarTable
from starmart.operators.dedup import ARRIVAL, deduplicate_keep_last
from starmart.operators.joins import KeySet, find_skewed_keys, salted_join
from starmart.operators.star import with_attributes
from starmart.operators.unions import union_all
from starmart.plans.screening import get_valid_lines
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse


def _states(stored: DataFrame, lines: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the stored and per-batch ``attributes`` of each natural key, dated ``valid_from``."""
    key = dimension.natural_key
    state = F.struct(*dimension.attributes)
    batch_states = lines.groupBy(*key, F.col("batch_date").alias("valid_from")).agg(
        F.min_by(state, "line_no").alias("attributes")
    )
    initial_states = stored.select(*key, state.alias("attributes"))
    return batch_states.unionByName(initial_states, allowMissingColumns=True)


def build_dimension_history(
    stored: DataFrame, lines: DataFrame, dimension: StarTable
) -> DataFrame:
    """Build SCD Type 2 history per natural key: the stored state, then each batch that changes it.

    ``valid_from`` is null for the stored state, and ``valid_to`` is exclusive. Lines are aggregated
    first, so even a heavily skewed key adds only one row per batch to its window partition.
    """
    key = dimension.natural_key
    window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("valid_from"))
    return (
        _states(stored, lines, dimension)
        .withColumn("previous", F.lag("attributes").over(window))
        .filter("attributes IS DISTINCT FROM previous")
        .select(
            *key,
            F.row_number().over(window).alias("version_no"),
            "attributes.*",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return every version of each customer's name and segment."""
    stored = Warehouse.open(spark, source).read(DIM_CUSTOMER)
    lines = get_valid_lines(read_table(spark, source, ORDER_FEED))
    return save(build_dimension_history(stored, lines, DIM_CUSTOMER), target)


def point_in_time_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each order line with its customer's current segment and segment as of the order date.

    The result reflects inserts and updates from the feed. Each customer's states are collected into
    one short timeline array, so each line is joined only once.
    """
    warehouse = Warehouse.open(spark, source)
    value_cols = ["customer_id", "order_date_key", "sales"]
    feed_df = get_valid_lines(read_table(spark, source, ORDER_FEED)).select(
        "source_row_id",
        *value_cols,
        *DIM_CUSTOMER.attributes,
        "batch_date",
        "line_no",
        ARRIVAL,
    )
    with ScratchDir(spark) as scratch:
        feed_df = scratch.materialize(feed_df)
        feed_row_ids = KeySet(feed_df.select("source_row_id"), feed_df.count())
        fact_df = feed_row_ids.remove_from(warehouse.read(FACT_ORDER_LINES))
        fact_df = with_attributes(fact_df, warehouse, ["customer_id"], "left")
        lines = union_all(
            [fact_df, deduplicate_keep_last(feed_df, ["source_row_id"], value_cols)]
        )
        lines = scratch.materialize(lines.select("source_row_id", *value_cols))

        state = F.struct(
            "valid_from", date_key("valid_from").alias("since"), "attributes.segment"
        )
        states = _states(warehouse.read(DIM_CUSTOMER), feed_df, DIM_CUSTOMER).groupBy(
            "customer_id"
        )
        timelines = states.agg(F.sort_array(F.collect_list(state)).alias("timeline"))
        skewed_keys = find_skewed_keys(lines, ["customer_id"])
        states_as_of = "filter(timeline, state -> state.since IS NULL OR state.since <= order_date_key)"
        enriched_df = (
            salted_join(
                lines, timelines, ["customer_id"], "left", skewed_keys, "source_row_id"
            )
            .withColumn("in_force", F.expr(f"try_element_at({states_as_of}, -1)"))
            .selectExpr(
                *lines.columns,
                "in_force.segment AS segment_then",
                "in_force.valid_from AS state_from",
                "try_element_at(timeline, -1).segment AS segment_now",
            )
        )
        return save(enriched_df, target)
