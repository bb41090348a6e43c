"""Fact table loads that do not insert customers, products, locations or ship modes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import concat_matching_names
from starmart.model import DIM_DATE, FACT_ORDER_LINES, MEASURES, ORDER_DATES
from starmart.operators.dedup import deduplicate_keep_last
from starmart.operators.joins import KeySet
from starmart.operators.lookup import KeyLookup, apply_key_lookups
from starmart.operators.merge import OLD_PARTITION, MergeCounts
from starmart.plans.held import PENDING_LINES
from starmart.plans.load import LoadTransaction
from starmart.plans.orders import (
    OrderLoadReport,
    build_key_lookups,
    merge_dimensions,
    merge_fact,
    validate_feed,
    with_dimension_keys,
)
from starmart.plans.screening import prepare_for_load
from starmart.sources.scratch import save
from starmart.sources.warehouse import Snapshot, Warehouse

UPDATABLE_COLUMNS = ("order_date_key", "ship_date_key", *MEASURES, "days_to_ship")


def with_missing_keys(
    lines: DataFrame, snapshot: Snapshot, deferred: Sequence[KeyLookup] = ()
) -> DataFrame:
    """Look up all six foreign keys and list the unresolved ones in ``missing_keys``.

    The ``deferred`` lookups only check that a dimension row exists; they do not add its key yet.
    """
    lines = with_dimension_keys(lines, snapshot, deferred=deferred)
    missing = {key: F.isnull(key) for key in FACT_ORDER_LINES.references}
    for key in ("order_date_key", "ship_date_key"):
        dates = snapshot.read(DIM_DATE).selectExpr(
            f"date_key AS {key}", f"true AS has_{key}"
        )
        lines, missing[key] = lines.join(F.broadcast(dates), key, "left"), F.isnull(
            f"has_{key}"
        )
    for lookup in deferred:
        key = lookup.dimension.primary_key
        lines, missing[key] = lookup.flag_missing(lines, f"no_{key}"), F.isnotnull(
            f"no_{key}"
        )
    return lines.withColumn("missing_keys", concat_matching_names(missing))


def _split_resolved_and_pending(
    load: LoadTransaction, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved lines with their foreign keys, and pending lines with ``missing_keys``.

    Pending lines retain all their columns, so for a large dimension they are joined only to the
    unmatched keys.
    """
    lookups = build_key_lookups(load, lines)
    flagged_df = with_missing_keys(lines, load.draft, lookups)
    resolved_df = apply_key_lookups(flagged_df.filter("missing_keys = ''"), lookups)
    return resolved_df, flagged_df.filter("missing_keys != ''").selectExpr(
        *PENDING_LINES.columns
    )


def load_ready_lines(feed: DataFrame, warehouse: Warehouse) -> OrderLoadReport:
    """Merge the lines whose dimension rows all exist, and store the rest as pending.

    Use this load when the dimensions are maintained externally. Feed positions are recorded so
    that a pending line released later cannot overwrite a newer version.
    """
    with LoadTransaction(warehouse, out_of_order=True) as load:
        lines = validate_feed(load, feed)
        resolved_df, pending_df = _split_resolved_and_pending(load, lines.valid)
        load.record(PENDING_LINES, pending_df)
        merge_fact(load, resolved_df, lines.row_ids)
        load.publish()
        return OrderLoadReport.of(load, lines)


def release_pending_lines(warehouse: Warehouse) -> MergeCounts:
    """Move pending lines whose dimension rows now exist to the fact table; the rest stay pending."""
    pending_df = warehouse.read(PENDING_LINES)
    with LoadTransaction(warehouse, out_of_order=True) as load:
        resolved_df, unresolved_df = _split_resolved_and_pending(
            load, prepare_for_load(pending_df)
        )
        load.before_publishing(
            partial(load.draft.replace, PENDING_LINES, unresolved_df)
        )
        row_ids = KeySet(
            pending_df.selectExpr("row_id AS source_row_id"), pending_df.count()
        )
        changes = merge_fact(load, resolved_df, row_ids)
        load.publish()
        return changes.counts


def apply_corrections(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the dates and measures of existing order lines, ignoring unmatched lines.

    Only folders containing a corrected line are rewritten; a year partition that only gains lines
    gets an additional folder. Any missing corrected dates are added to the date dimension first.
    Returns the number of corrected ``lines`` per ``from_year`` and ``to_year``.
    """
    with LoadTransaction(warehouse) as load:
        lines = validate_feed(load, feed)
        fact_df = load.draft.read(FACT_ORDER_LINES)
        stats = load.extent(FACT_ORDER_LINES)
        existing = lines.row_ids.narrow(fact_df, stats)
        latest = deduplicate_keep_last(
            lines.valid, ["source_row_id"], [*UPDATABLE_COLUMNS, *ORDER_DATES]
        )
        corrections = load.scratch.materialize(
            latest.join(existing, "source_row_id", "left_semi")
        )
        merge_dimensions(load, corrections, lines.valid_count, [DIM_DATE])
        changes = load.merge(FACT_ORDER_LINES, corrections, lines.row_ids)
        changes_by_year = changes.rows.groupBy(
            F.col(OLD_PARTITION).alias("from_year"),
            F.expr(FACT_ORDER_LINES.partitioning.expression).alias("to_year"),
        )
        report = save(changes_by_year.agg(F.count("*").alias("lines")))
        load.publish()
        return report
