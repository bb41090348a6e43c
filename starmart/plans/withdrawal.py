"""Roll back an order batch that was loaded into the star schema by mistake."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import (
    DATE,
    FACT_ORDER_LINES,
    KEYED_DIMENSIONS,
    ORDER_TABLES,
    TEXT,
    StarTable,
    Table,
    column,
)
from starmart.operators.dedup import VERSION
from starmart.operators.joins import KeySet
from starmart.plans.load import LoadTransaction
from starmart.plans.orders import dimension_rows, fact_rows, with_dimension_keys
from starmart.plans.positions import POSITION_TABLES
from starmart.plans.screening import validate_lines
from starmart.sources.warehouse import FOLDER, Snapshot, Warehouse

WITHDRAWN_LINES = Table(
    "withdrawn_order_lines",
    "Fact rows as they were before the withdrawal of a batch deleted or replaced them.",
    (
        column("batch_date", DATE),
        column("outcome", TEXT, "Either deleted or replaced."),
        *FACT_ORDER_LINES.fields,
    ),
)


def rollback_batch(
    feed: DataFrame, batch_date: date, original: Snapshot, warehouse: Warehouse
) -> None:
    """Atomically roll back one batch of a loaded ``feed``.

    Each row that the batch loaded is restored from the other batches, falling back to ``original``,
    the snapshot from before the feed was loaded. If neither has the row, a fact row is deleted and
    a dimension row is kept, since other rows may reference it. Keys never change, and the rollback
    is idempotent.
    """
    with LoadTransaction(warehouse) as load:
        lines = validate_lines(warehouse.spark, feed, load.scratch.new_path()).valid
        tables = [table for table in ORDER_TABLES if table.overwrites]
        load.together(
            *(
                partial(_rollback_table, load, table, lines, batch_date, original)
                for table in tables
            )
        )
        load.publish()


def _rollback_table(
    load: LoadTransaction,
    table: StarTable,
    lines: DataFrame,
    day: date,
    original: Snapshot,
) -> None:
    join_keys = table.match_key
    attributes = F.struct(*table.attributes)
    in_batch = F.col("batch_date") == day
    affected_keys_df = load.scratch.materialize(
        lines.filter(in_batch).select(join_keys).distinct()
    )
    affected_keys = KeySet(affected_keys_df, affected_keys_df.count())
    other_batches_df = affected_keys.prefilter(lines.filter(~in_batch))
    if table is FACT_ORDER_LINES:
        unused_columns = (
            name for dimension in KEYED_DIMENSIONS for name in dimension.attributes
        )
        other_batches_df = load.scratch.materialize(
            other_batches_df.drop(*unused_columns).join(
                affected_keys_df, join_keys, "left_semi"
            )
        )
        replacements_df = fact_rows(
            with_dimension_keys(other_batches_df, load.warehouse)
        )
    else:
        # Most lines share a dimension row with the batch, so deduplicate them before the join.
        replacements_df = dimension_rows(other_batches_df, table).join(
            affected_keys_df, join_keys, "left_semi"
        )
    replacements_df = load.scratch.materialize(
        replacements_df.select(*join_keys, VERSION, attributes.alias("resent"))
    )
    _rollback_positions(load, POSITION_TABLES[table], day, replacements_df)

    prefilter = partial(affected_keys.narrow, stored=load.extent(table))
    changes_df = (
        prefilter(load.draft.locate(table))
        .join(affected_keys_df, join_keys, "left_semi")
        .join(replacements_df, join_keys, "left")
        .join(
            prefilter(original.read(table)).select(
                *join_keys, attributes.alias("original")
            ),
            join_keys,
            "left",
        )
        .withColumn("restored", F.coalesce("resent", "original"))
        .filter(
            F.coalesce(
                F.col("restored") != attributes, F.lit(table is FACT_ORDER_LINES)
            )
        )
    )
    changes_df = load.scratch.materialize(changes_df)
    if not (counts_by_folder := dict(changes_df.groupBy(FOLDER).count().collect())):
        return

    def get_restored_rows(condition: str) -> DataFrame:
        return changes_df.filter(condition).select(
            table.primary_key, *join_keys, "restored.*"
        )

    change_count = sum(counts_by_folder.values())
    initial_stats = load.extent(table)
    changed_keys = KeySet(changes_df.select(table.primary_key), change_count)
    load.rewrite(
        table,
        counts_by_folder,
        changed_keys,
        get_restored_rows("restored IS NOT NULL"),
        initial_stats.rows,
    )
    # Rows from the original snapshot are restored unchecked, even with an already broken foreign key.
    load.check(
        table, get_restored_rows("resent IS NOT NULL"), change_count, initial_stats
    )
    if table is FACT_ORDER_LINES:
        outcome = F.expr("nvl2(restored, 'replaced', 'deleted')")
        audit_columns = {"batch_date": F.lit(day), "outcome": outcome}
        load.record(WITHDRAWN_LINES, changes_df.withColumns(audit_columns))


def _rollback_positions(
    load: LoadTransaction, position_table: Table, day: date, replacements_df: DataFrame
) -> None:
    """Replace this batch's recorded positions with the rows' positions in the other batches."""
    positions_df = load.draft.read(position_table)
    in_batch = F.col(VERSION)["batch"] == F.unix_date(F.lit(day))
    if not positions_df.filter(in_batch).isEmpty():
        load.draft.replace(
            position_table,
            positions_df.filter(~in_batch).union(
                replacements_df.select(position_table.columns)
            ),
        )
