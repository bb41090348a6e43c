"""Strict loads, which accept or reject a whole batch instead of skipping its invalid rows.

Each batch is accepted independently of the others, so all batches are validated in one pass and
the accepted ones are merged in another. This avoids rewriting the tables once per batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.functions.text import strip_white_space
from starmart.model import (
    BIGINT,
    DATE,
    DIM_RECOMMENDATIONS,
    ENTRY_FIELDS,
    FACT_ORDER_LINES,
    MONEY_TOTAL,
    TEXT,
    Table,
    column,
)
from starmart.operators.constraints import repeated_keys
from starmart.operators.dedup import FIRST_ARRIVAL
from starmart.operators.joins import TableStats
from starmart.operators.merge import ACTION
from starmart.operators.numbering import number_rows
from starmart.plans.load import LoadTransaction
from starmart.plans.orders import merge_lines, validate_feed
from starmart.plans.recommendations import (
    REJECTED_ENTRIES,
    merge_entries,
    stage_validated_entries,
)
from starmart.plans.screening import ValidatedLines, first_validation_error, parse_lines
from starmart.sources.order_csv import read_order_exports
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse

REJECTED_BATCHES = Table(
    "refused_order_batches",
    "Order batches that a strict load refused, and why.",
    (
        column("batch_date", DATE),
        column("lines", BIGINT),
        column("invalid_lines", BIGINT),
        column("repeated_row_ids", BIGINT),
        column(
            "faults", TEXT, "The kinds of fault on its invalid lines, joined by commas."
        ),
    ),
)

ORPHAN_KEYS = Table(
    "refused_product_keys",
    "The unknown product keys for which a strict load refused an enrichment run.",
    (
        column("run_date", DATE),
        column("product_key", BIGINT),
        column("entries", BIGINT),
    ),
)


def _with_running_totals(
    validation_df: DataFrame, deltas_df: DataFrame, day: str, scratch: ScratchDir
) -> DataFrame:
    """Join each date's result to its deltas and add their running totals as ``<name>_so_far``."""
    delta_columns = [name for name in deltas_df.columns if name != day]
    joined_df = validation_df.join(deltas_df, day, "left").fillna(0, delta_columns)
    return number_rows(
        joined_df,
        [day],
        "turn",
        scratch,
        {f"{name}_so_far": name for name in delta_columns},
    )


def _accepted_dates_filter(validation_df: DataFrame, day: str) -> Column:
    return F.col(day).isin(
        [row[day] for row in validation_df.filter("accepted").select(day).collect()]
    )


def validate_batches(feed: DataFrame) -> DataFrame:
    """Return each batch's line count, validation errors and ``accepted`` flag."""
    errors_df = (
        parse_lines(feed)
        .groupBy("batch_date", first_validation_error().alias("fault"))
        .count()
        .groupBy("batch_date")
        .agg(
            F.expr("sum(count) AS lines"),
            F.expr("sum(nvl2(fault, count, 0)) AS invalid_lines"),
            F.expr("array_join(array_sort(collect_list(fault)), ',') AS faults"),
        )
    )
    duplicates_df = (
        repeated_keys(feed.filter("row_id IS NOT NULL"), ["batch_date", "row_id"])
        .groupBy("batch_date")
        .agg(F.count("*").alias("repeated_row_ids"))
    )
    return (
        errors_df.join(duplicates_df, "batch_date", "left")
        .fillna(0, ["repeated_row_ids"])
        .withColumn("accepted", F.expr("invalid_lines = 0 AND repeated_row_ids = 0"))
    )


def _with_cumulative_fact_totals(
    validation_df: DataFrame,
    lines: ValidatedLines,
    fact: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """The verdicts with the rows and sales that ``fact`` has once the accepted lines so far are in.

    An accepted batch has each row ID once, so a row ID's window holds at most one line per batch.
    """
    fact_stats = TableStats.of(fact, ["source_row_id"])
    (initial_sales,) = fact.agg(money("sum(sales)")).first()
    stored_df = lines.row_ids.narrow(fact, fact_stats).selectExpr(
        "source_row_id", "sales AS stored"
    )
    previous_sales = F.lag("sales").over(
        Window.partitionBy("source_row_id").orderBy("batch_date")
    )
    deltas_df = (
        lines.valid.join(stored_df, "source_row_id", "left")
        .withColumn("replaced", F.coalesce(previous_sales, "stored"))
        .groupBy("batch_date")
        .agg(
            F.expr("count_if(replaced IS NULL) AS added_rows"),
            F.expr("sum(sales - coalesce(replaced, 0)) AS added_sales"),
        )
    )
    return _with_running_totals(validation_df, deltas_df, "batch_date", scratch).select(
        "batch_date",
        "lines",
        "invalid_lines",
        "repeated_row_ids",
        "accepted",
        (F.col("added_rows_so_far") + fact_stats.rows).alias("fact_rows"),
        (F.col("added_sales_so_far") + initial_sales)
        .cast(MONEY_TOTAL)
        .alias("fact_sales"),
    )


def load_orders_strictly(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load only the batches with no invalid lines and no duplicate row IDs.

    Returns one row per batch with its validation result and the fact table's row count and sales
    after that batch. Nothing is published unless the final totals match the written fact table.
    """
    initial_fact_df = warehouse.read(FACT_ORDER_LINES)
    with LoadTransaction(warehouse) as load:
        validation_df = load.scratch.materialize(validate_batches(feed))
        load.record(REJECTED_BATCHES, validation_df.filter("NOT accepted"))
        lines = validate_feed(
            load, feed.filter(_accepted_dates_filter(validation_df, "batch_date"))
        )
        report_future = load.before_publishing(
            lambda: save(
                _with_cumulative_fact_totals(
                    validation_df, lines, initial_fact_df, load.scratch
                )
            )
        )
        merge_lines(load, lines)
        _verify_fact_totals(report_future.result(), load.draft.read(FACT_ORDER_LINES))
        load.publish()
        return report_future.result()


def _verify_fact_totals(report_df: DataFrame, fact: DataFrame) -> None:
    expected = (
        report_df.orderBy(F.desc("batch_date"))
        .select("fact_rows", "fact_sales")
        .first()
    )
    actual = fact.agg(F.count("*"), money("sum(sales)")).first()
    if expected and tuple(expected) != tuple(actual):
        raise RuntimeError(
            f"The fact has rows and sales of {tuple(actual)}, not {expected}"
        )


def load_order_exports_strictly(
    spark: SparkSession, exports: str, location: str, multi_line: bool = True
) -> DataFrame:
    """Strictly load CSV exports as one batch dated today, creating the warehouse if needed."""
    with ScratchDir(spark) as scratch:
        records_df = read_order_exports(spark, exports, scratch, multi_line)
        batch_columns = {
            "line_no": F.col("record_no"),
            "batch_date": F.lit(date.today()),
        }
        feed = scratch.materialize(records_df.withColumns(batch_columns))
        return load_orders_strictly(feed, Warehouse.create(spark, location))


def load_recommendations_strictly(
    documents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load only the runs in which no otherwise valid entry references an unknown product key.

    Returns one row per run with its validation result and the table's row count after that run.
    """
    initial_row_count = warehouse.read(DIM_RECOMMENDATIONS).count()
    with LoadTransaction(warehouse) as load:
        entries_df = stage_validated_entries(load, documents)
        is_orphan = F.expr("reason = 'unknown_key'")
        for name in ENTRY_FIELDS:
            is_orphan &= strip_white_space(name) != ""
        counts_df = entries_df.groupBy("run_date").agg(
            F.count_if(F.isnull("reason") | is_orphan).alias("submitted"),
            F.count_if(is_orphan).alias("orphan_entries"),
        )
        validation_df = load.scratch.materialize(
            documents.select("run_date")
            .distinct()
            .join(counts_df, "run_date", "left")
            .fillna(0)
            .withColumn("accepted", F.expr("orphan_entries = 0"))
        )
        grouped_orphans = entries_df.filter(is_orphan).groupBy(
            "run_date", "product_key"
        )
        load.record(ORPHAN_KEYS, grouped_orphans.agg(F.count("*").alias("entries")))

        accepted_df = entries_df.filter(
            _accepted_dates_filter(validation_df, "run_date")
        )
        load.record(REJECTED_ENTRIES, accepted_df.filter("reason IS NOT NULL"))
        changes = merge_entries(load, accepted_df, accepted_df.count())

        deltas_df = (
            changes.rows.filter(f"{ACTION} = 'inserted'")
            .groupBy(
                F.expr(f"date_from_unix_date({FIRST_ARRIVAL}.batch)").alias("run_date")
            )
            .agg(F.count("*").alias("added_rows"))
        )
        totals_df = _with_running_totals(
            validation_df, deltas_df, "run_date", load.scratch
        )
        table_rows = F.col("added_rows_so_far") + initial_row_count
        report_df = save(
            totals_df.select(*validation_df.columns, table_rows.alias("table_rows"))
        )
        load.publish()
        return report_df
