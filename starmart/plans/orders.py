"""Load order lines into the five dimensions and the fact table.

Any number of batches is merged in one pass, with the same result as loading them sequentially:
a dimension row takes its attributes from the first line of the latest batch containing its key, a
fact row takes them from its last line, and surrogate keys are assigned in order of first arrival.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, day_attributes
from starmart.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_ORDER_LINES,
    KEYED_DIMENSIONS,
    LINEAGE_FIELDS,
    ORDER_FIELDS,
    ORDER_DATES,
    ORDER_TABLES,
    TEXT,
    StarTable,
    Table,
    column,
)
from starmart.operators.dedup import (
    ARRIVAL,
    deduplicate_within_batch,
    deduplicate_keep_first_in_latest_batch,
    deduplicate_keep_last,
)
from starmart.operators.joins import KeySet, salted_join
from starmart.operators.lookup import KeyLookup, apply_key_lookups
from starmart.operators.merge import ChangeSet, MergeCounts
from starmart.operators.star import is_broadcast_dimension, find_keys_to_salt
from starmart.plans.held import drop_superseded
from starmart.plans.load import LoadTransaction, UpsertPlan
from starmart.plans.screening import ValidatedLines, validate_lines, get_valid_lines
from starmart.sources.order_csv import read_order_exports
from starmart.sources.scratch import ScratchDir
from starmart.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = Table(
    "rejected_order_lines",
    "Order lines that could not be loaded, with their original cells and first fault.",
    (
        *LINEAGE_FIELDS,
        *ORDER_FIELDS,
        column("reason", TEXT, "One of missing, bad_date, bad_number and overflow."),
        column("column_name", TEXT, "The first column with that fault."),
    ),
)

_LOADED_BATCHES = "loaded_order_batches"


@dataclass(frozen=True)
class OrderLoadReport:
    """Counts of lines read and rejected by a load, plus merge counts by table name."""

    lines_read: int
    lines_rejected: int
    tables: dict[str, MergeCounts]

    @classmethod
    def of(cls, load: LoadTransaction, lines: ValidatedLines) -> OrderLoadReport:
        """Build the report for a completed load and log its line counts."""
        lines_read = lines.valid_count + lines.rejected_count
        log.info("%d order lines read, %d rejected", lines_read, lines.rejected_count)
        return cls(lines_read, lines.rejected_count, dict(sorted(load.counts.items())))


def dimension_rows(lines: DataFrame, dimension: StarTable) -> DataFrame:
    """Build one dimension row per key from valid lines. Gaps between dates are not filled."""
    if dimension is DIM_DATE:
        dates = lines.selectExpr(
            "explode(array(order_date, ship_date)) AS full_date"
        ).distinct()
        return dates.withColumns(
            {"date_key": date_key("full_date"), **day_attributes("full_date")}
        )
    if not dimension.grows:
        lines = deduplicate_within_batch(lines, dimension.columns[1:])
    return deduplicate_keep_first_in_latest_batch(
        lines, dimension.natural_key, dimension.attributes
    )


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Build fact rows from lines with dimension keys, keeping the last line per row ID."""
    value_cols = [name for name in FACT_ORDER_LINES.attributes if name in keyed.columns]
    return deduplicate_keep_last(keyed, FACT_ORDER_LINES.natural_key, value_cols)


def with_dimension_keys(
    lines: DataFrame,
    snapshot: Snapshot,
    pending_changes: Iterable[ChangeSet] = (),
    deferred: Sequence[KeyLookup] = (),
) -> DataFrame:
    """Look up each line's four surrogate keys by natural key, using null where there is no match.

    Rows inserted by ``pending_changes`` are also matched. Spark broadcasts a dimension whose files
    are small enough. Larger dimensions use a shuffle join with skewed keys salted, unless they are
    handled by one of the ``deferred`` lookups.
    """
    keyed = lines
    changes_by_table = {c.table: c for c in pending_changes if c.counts.inserted}
    for dimension in KEYED_DIMENSIONS:
        if any(lookup.dimension is dimension for lookup in deferred):
            continue
        join_key = dimension.natural_key
        inserted_count = 0
        dim_df = snapshot.read(dimension).select(dimension.primary_key, *join_key)
        if changes := changes_by_table.get(dimension):
            dim_df = dim_df.union(
                changes.inserted_rows.select(dimension.primary_key, *join_key)
            )
            inserted_count = changes.counts.inserted
        skewed_keys = find_keys_to_salt(
            lines, snapshot, dimension, join_key, inserted_count
        )
        keyed = salted_join(keyed, dim_df, join_key, "left", skewed_keys, ARRIVAL)
    return keyed


def build_key_lookups(
    load: LoadTransaction, lines: DataFrame, change_sets: Iterable[ChangeSet] = ()
) -> list[KeyLookup]:
    """Build key lookups for the dimensions whose joins would otherwise shuffle ``lines``.

    Reuses the keys already matched in ``change_sets``, which must come from merging the same lines.
    """
    changes_by_table = {c.table: c for c in change_sets}

    def build_lookup(dimension: StarTable) -> KeyLookup | None:
        changes = changes_by_table.get(dimension)
        if is_broadcast_dimension(
            load.draft, dimension, changes.counts.inserted if changes else 0
        ):
            return None
        if changes:
            return KeyLookup.of(dimension, changes.keys, load.scratch)
        join_key = dimension.match_key
        keys_df = (
            lines.select(join_key)
            .distinct()
            .join(load.draft.read(dimension), join_key, "left")
        )
        return KeyLookup.of(dimension, keys_df, load.scratch)

    return list(
        filter(
            None,
            load.together(*(partial(build_lookup, dim) for dim in KEYED_DIMENSIONS)),
        )
    )


def validate_feed(load: LoadTransaction, feed: DataFrame) -> ValidatedLines:
    """Parse a raw feed once for all load steps and quarantine its invalid lines."""
    lines = validate_lines(load.warehouse.spark, feed, load.scratch.new_path())
    if lines.rejected_count:
        load.record(REJECTED_LINES, lines.rejected)
    return lines


def merge_dimensions(
    load: LoadTransaction,
    lines: DataFrame,
    line_count: int,
    dimensions: Sequence[StarTable] = DIMENSIONS,
) -> list[ChangeSet]:
    """Merge valid lines into the dimensions concurrently. ``line_count`` is an upper bound."""
    return _apply_upserts(
        load, _plan_dimension_upserts(load, lines, line_count, dimensions)
    )


def _plan_dimension_upserts(
    load: LoadTransaction,
    lines: DataFrame,
    line_count: int,
    dimensions: Sequence[StarTable],
) -> list[UpsertPlan]:
    def plan_upsert(dimension: StarTable) -> UpsertPlan:
        keys = (
            KeySet(lines.select(dimension.match_key), line_count)
            if dimension.grows
            else None
        )
        return load.decide(dimension, dimension_rows(lines, dimension), keys)

    return load.together(*(partial(plan_upsert, dimension) for dimension in dimensions))


def _apply_upserts(
    load: LoadTransaction, plans: Sequence[UpsertPlan]
) -> list[ChangeSet]:
    return load.together(*(partial(load.apply, plan) for plan in plans))


def merge_fact(load: LoadTransaction, keyed: DataFrame, row_ids: KeySet) -> ChangeSet:
    """Upsert the last line per row ID into the fact table.

    ``row_ids`` must include every row ID in ``keyed``. An unresolved dimension key fails the load
    at publish time, reporting the number of affected rows.
    """
    return load.merge(FACT_ORDER_LINES, fact_rows(keyed), row_ids)


def merge_lines(
    load: LoadTransaction,
    lines: ValidatedLines,
    after_dimensions: Callable[[], object] = lambda: None,
) -> None:
    """Merge valid lines into the dimensions, then the fact table.

    No table is read if there are no valid lines. Surrogate keys never change, so the fact upsert
    is planned while the dimensions are being written.
    """
    if not lines.valid_count:
        load.counts.update({table.name: MergeCounts() for table in ORDER_TABLES})
        return
    load.measure(ORDER_TABLES)
    dimension_plans = _plan_dimension_upserts(
        load, lines.valid, lines.valid_count, DIMENSIONS
    )
    pending_changes = [plan.changes for plan in dimension_plans]
    lookups = build_key_lookups(load, lines.valid, pending_changes)
    keyed = with_dimension_keys(lines.valid, load.draft, pending_changes, lookups)
    keyed = apply_key_lookups(keyed, lookups)

    def write_dimensions() -> None:
        _apply_upserts(load, dimension_plans)
        after_dimensions()

    def plan_fact_upsert() -> UpsertPlan:
        return load.decide(FACT_ORDER_LINES, fact_rows(keyed), lines.row_ids)

    _, fact_plan = load.together(write_dimensions, plan_fact_upsert)
    load.apply(fact_plan)
    drop_superseded(load, lines.valid)


def load_orders(
    feed: DataFrame, warehouse: Warehouse, out_of_order: bool = False
) -> OrderLoadReport:
    """Load raw order lines and publish all six tables atomically. The load is idempotent.

    ``feed`` contains the order columns and ``line_no``, plus ``batch_date`` for multiple batches.
    """
    with LoadTransaction(warehouse, out_of_order) as load:
        lines = validate_feed(load, feed)
        merge_lines(load, lines)
        load.publish()
        return OrderLoadReport.of(load, lines)


def load_dimensions(
    feed: DataFrame, warehouse: Warehouse, dimensions: Sequence[StarTable] = DIMENSIONS
) -> dict[str, MergeCounts]:
    """Load dimensions from the valid lines of a raw feed, leaving the fact table unchanged."""
    with LoadTransaction(warehouse) as load:
        lines = get_valid_lines(feed)
        if len(dimensions) > 1:
            dimension_cols = (
                name for dim in KEYED_DIMENSIONS for name in dim.columns[1:]
            )
            lines = load.scratch.materialize(
                lines.select(*dimension_cols, *ORDER_DATES, ARRIVAL)
            )
        merge_dimensions(load, lines, feed.count(), dimensions)
        load.publish()
        return load.counts


def load_order_exports(
    spark: SparkSession, exports: str, location: str, multi_line: bool = True
) -> OrderLoadReport:
    """Load a folder or archive of CSV exports as one batch, creating the warehouse if needed."""
    with ScratchDir(spark) as scratch:
        records = read_order_exports(spark, exports, scratch, multi_line)
        feed = records.withColumnRenamed("record_no", "line_no")
        return load_orders(feed, Warehouse.create(spark, location))


def load_new_batches(
    feed: DataFrame,
    warehouse: Warehouse,
    after_dimensions: Callable[[], object] = lambda: None,
) -> OrderLoadReport:
    """Incrementally load batches that earlier runs have not completed, publishing in two steps.

    Dimensions are published first, then ``after_dimensions`` is called, for example to announce new
    products while the much larger fact table is merged. Batches are marked complete once the fact
    table is published. If the job fails in between, a rerun resolves the same keys and completes
    the fact load.

    A completed batch is reloaded if its line count or maximum ``line_no`` has changed. A
    late-arriving batch never overwrites values from a newer batch.
    """
    batch_stats = (
        feed.groupBy("batch_date").agg(F.count("*"), F.max("line_no")).collect()
    )
    completed = warehouse.progress.get(_LOADED_BATCHES, {})
    pending = {
        day: stats for day, *stats in batch_stats if completed.get(str(day)) != stats
    }
    is_pending = F.col("batch_date").isin(*filter(None, pending))
    is_pending |= F.isnull("batch_date") & F.lit(None in pending)
    with LoadTransaction(warehouse, out_of_order=True) as load:

        def publish_dimensions() -> None:
            load.publish()
            after_dimensions()

        lines = validate_feed(load, feed.filter(is_pending))
        merge_lines(load, lines, publish_dimensions)
        load.draft.progress[_LOADED_BATCHES] = completed | {
            str(day): pending[day] for day in pending
        }
        load.publish()
        return OrderLoadReport.of(load, lines)
