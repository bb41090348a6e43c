"""Pending order lines, held back from the fact table because of late-arriving dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.model import (
    BIGINT,
    DATE,
    FACT_ORDER_LINES,
    LINEAGE_FIELDS,
    MEASURES,
    ORDER_COLUMNS,
    ORDER_DATES,
    TEXT,
    Table,
    column,
)
from starmart.plans.load import LoadTransaction

_COLUMN_TYPES = {
    "row_id": BIGINT,
    **dict.fromkeys(ORDER_DATES, DATE),
    **{
        name: FACT_ORDER_LINES.schema[name].dataType
        for name in (*MEASURES, "days_to_ship")
    },
}

PENDING_LINES = Table(
    "held_order_lines",
    "Valid order lines, typed, that wait for dimension rows to arrive.",
    (
        *LINEAGE_FIELDS,
        *(
            column(name, _COLUMN_TYPES.get(name, TEXT))
            for name in (*ORDER_COLUMNS, "days_to_ship")
        ),
        column(
            "missing_keys",
            TEXT,
            "The fact's references that found no row, joined by commas.",
        ),
    ),
)


def drop_superseded(load: LoadTransaction, lines: DataFrame) -> None:
    """Drop pending lines whose row ID matches a newly loaded line that has no batch date.

    Undated lines, such as those from a CSV export, follow last-write-wins semantics. They record no
    feed position, so nothing else would stop a pending line from overwriting them when released.
    """
    if load.out_of_order or not load.draft.paths(PENDING_LINES):
        return
    pending = load.draft.read(PENDING_LINES)
    undated = lines.filter("batch_date IS NULL").select("row_id")
    if not pending.join(undated, "row_id", "left_semi").isEmpty():
        load.draft.replace(PENDING_LINES, pending.join(undated, "row_id", "left_anti"))
