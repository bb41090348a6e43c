"""Small monitoring tables, updated incrementally from each micro-batch of the order stream."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.metrics import money
from starmart.model import (
    BIGINT,
    DATE,
    FACT_ORDER_LINES,
    INT,
    MONEY,
    MONEY_TOTAL,
    ORDER_FEED,
    SMALLINT,
    TEXT,
    Partitioning,
    Table,
    column,
)
from starmart.operators.dedup import (
    ARRIVAL,
    VERSION,
    VERSION_FIELD,
    deduplicate_keep_last,
)
from starmart.operators.joins import KeySet
from starmart.plans.load import LoadTransaction
from starmart.plans.screening import get_valid_lines
from starmart.sources.scratch import ScratchDir
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inbox import LandingZone, replay_archive

DAILY_REGION_SALES = Table(
    "daily_region_sales",
    "Totals per order day and region over the latest version of every streamed line.",
    (
        column("order_date", DATE),
        column("region", TEXT),
        column("lines", BIGINT),
        column("units", BIGINT),
        column("total_sales", MONEY_TOTAL),
        column("total_profit", MONEY_TOTAL),
    ),
)

COUNTED_LINES = Table(
    "daily_region_sales_lines",
    "Every version of a line that the totals have counted. The highest is the one in them now.",
    (
        column("row_id", BIGINT),
        column("order_date", DATE),
        column("region", TEXT),
        column("quantity", SMALLINT),
        column("sales", MONEY),
        column("profit", MONEY),
        VERSION_FIELD,
    ),
    partitioning=Partitioning.by_range_of("row_id"),
    sort_order=("row_id",),
)

FEED_LATENESS = Table(
    "feed_lateness",
    "Per delivery day and order month: how many lines came, how late, and how many were stored.",
    (
        column("batch_date", DATE),
        column("order_month", DATE),
        column("lines", BIGINT),
        column("stored_lines", BIGINT),
        column("max_delay_days", INT),
    ),
)


def read_counted_versions(warehouse: Warehouse, row_ids_df: DataFrame) -> DataFrame:
    """Read the counted versions of these row IDs with partition pruning; may return extra rows."""
    spec = COUNTED_LINES.partitioning
    partition_counts = dict(
        row_ids_df.groupBy(F.expr(spec.expression)).count().collect()
    )
    history_df = warehouse.scan(COUNTED_LINES).filter(
        F.col(spec.column).isin(*partition_counts)
    )
    return KeySet(row_ids_df, sum(partition_counts.values())).prefilter(history_df)


def _get_line_changes(
    feed: DataFrame, warehouse: Warehouse, scratch: ScratchDir
) -> DataFrame:
    """Return the ``new`` and last counted (``old``) version of each inserted or updated row ID."""
    value_cols = COUNTED_LINES.columns[1:-1]
    line_struct = F.struct(*value_cols, VERSION)
    new_df = deduplicate_keep_last(
        get_valid_lines(feed), ["row_id"], value_cols
    ).select("row_id", line_struct.alias("new"))
    new_df = scratch.materialize(new_df)
    history_df = read_counted_versions(warehouse, new_df.select("row_id"))
    old_df = deduplicate_keep_last(
        history_df.withColumnRenamed(VERSION, ARRIVAL), ["row_id"], value_cols
    )
    joined_df = new_df.join(
        old_df.select("row_id", line_struct.alias("old")), "row_id", "left"
    )
    return scratch.materialize(
        joined_df.filter(f"old IS NULL OR new.{VERSION} > old.{VERSION}")
    )


def _apply_changes_to_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the totals with each new version added and each old version retracted."""
    deltas_df = (
        changes_df.selectExpr("stack(2, 1L, new, -1L, old) AS (lines, line)")
        .filter("line IS NOT NULL")
        .selectExpr(
            "line.order_date",
            "line.region",
            "lines",
            "lines * line.quantity AS units",
            "lines * line.sales AS total_sales",
            "lines * line.profit AS total_profit",
        )
    )
    return (
        deltas_df.unionByName(totals_df)
        .groupBy("order_date", "region")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "units")),
            *(
                money(f"sum({name})").alias(name)
                for name in ("total_sales", "total_profit")
            ),
        )
        .filter("lines > 0")
    )


def update_daily_region_sales(feed: DataFrame, warehouse: Warehouse) -> None:
    """Add a micro-batch's order lines to the totals and retract the versions they supersede.

    Corrections can arrive arbitrarily late, so counted lines could never be evicted from a state
    store. They are kept in an append-only table that is committed atomically with the totals.
    """
    with LoadTransaction(warehouse) as load:
        changes_df = _get_line_changes(feed, warehouse, load.scratch)
        if changes_df.isEmpty():
            return
        totals_df = _apply_changes_to_totals(
            warehouse.read(DAILY_REGION_SALES), changes_df
        )
        load.together(
            partial(load.draft.replace, DAILY_REGION_SALES, totals_df),
            partial(
                load.draft.append, COUNTED_LINES, changes_df.select("row_id", "new.*")
            ),
        )
        load.publish()


def update_feed_lateness(feed: DataFrame, increment: int, warehouse: Warehouse) -> None:
    """Add a micro-batch to the lateness monitor unless its ID, ``increment``, was already seen."""
    if increment <= warehouse.progress.get(FEED_LATENESS.name, -1):
        return
    group_cols = ["batch_date", "order_month"]
    with LoadTransaction(warehouse) as load:
        row_stats_df = load.scratch.materialize(
            get_valid_lines(feed)
            .withColumn("order_month", F.trunc("order_date", "month"))
            .groupBy(*group_cols, "source_row_id")
            .agg(
                F.count("*").alias("lines"),
                F.max(F.datediff("batch_date", "order_date")).alias("max_delay_days"),
            )
        )
        fact_df = warehouse.read(FACT_ORDER_LINES)
        fact_stats = load.extent(FACT_ORDER_LINES)
        load.draft.note(FACT_ORDER_LINES, asdict(fact_stats))
        row_ids = KeySet(row_stats_df.select("source_row_id"), row_stats_df.count())
        stored_ids_df = row_ids.narrow(
            fact_df.select("source_row_id"), fact_stats
        ).distinct()
        lateness_df = (
            row_stats_df.join(
                stored_ids_df.selectExpr("*", "1 AS stored"), "source_row_id", "left"
            )
            .withColumn("stored_lines", F.expr("lines * coalesce(stored, 0)"))
            .select(FEED_LATENESS.columns)
            .unionByName(warehouse.read(FEED_LATENESS))
            .groupBy(*group_cols)
            .agg(
                *(F.sum(name).alias(name) for name in ("lines", "stored_lines")),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        load.draft.replace(FEED_LATENESS, lateness_df)
        load.draft.progress[FEED_LATENESS.name] = increment
        load.publish()


def follow_daily_region_sales(
    inbox: LandingZone, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that maintains daily sales per region; corrections replace prior versions."""

    def process_batch(
        batch_df: DataFrame, _: int, current_warehouse: Warehouse
    ) -> None:
        update_daily_region_sales(batch_df, current_warehouse)

    return inbox.follow(ORDER_FEED, warehouse, DAILY_REGION_SALES.name, process_batch)


def follow_feed_lateness(inbox: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that tracks late-arriving data by batch date and order month."""
    return inbox.follow(ORDER_FEED, warehouse, FEED_LATENESS.name, update_feed_lateness)


def stream_daily_region_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the order feed into the daily totals stored at ``target`` and return them."""
    feed = read_table(spark, source, ORDER_FEED)
    clone = Warehouse.open(spark, source).clone(target)
    return replay_archive(feed, "line_no", follow_daily_region_sales, clone).read(
        DAILY_REGION_SALES
    )


def stream_feed_lateness(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the order feed into the lateness monitor stored at ``target`` and return it."""
    feed = read_table(spark, source, ORDER_FEED)
    clone = Warehouse.open(spark, source).clone(target)
    return replay_archive(feed, "line_no", follow_feed_lateness, clone).read(
        FEED_LATENESS
    )
