"""Helpers to find shuffles in a job's write plans, and a minimal star schema to test them on."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from starmart import model
from tests.rows import (
    FEBRUARY,
    MARCH,
    make_calendar_row,
    make_fact_row,
    line,
    write_source,
)


def get_physical_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def find_shuffle_inputs(plans: list[str], *columns: str) -> list[str]:
    """Return the input of each shuffle Exchange that includes all the given columns."""
    exchanges = re.findall(r"\) Exchange\nInput.*", "\n".join(plans))
    return [
        exchange
        for exchange in exchanges
        if set(columns) <= set(re.findall(r"(\w+)#", exchange))
    ]


def write_minimal_star_source(directory: Path) -> str:
    """Write a star schema with one fact row, plus an order feed.

    The feed corrects that row twice and adds two lines with unknown dimension keys.
    """
    tables = {
        model.DIM_DATE: [make_calendar_row(date(2016, 1, day)) for day in (8, 10)],
        model.DIM_CUSTOMER: [(1, "C-1", "Ada Quill", "Consumer")],
        model.DIM_PRODUCT: [(1, "P-1", "Desk", "Furniture", "Worktops")],
        model.DIM_GEOGRAPHY: [
            (1, "01234", "Elmby", "Norland", "East", "United States")
        ],
        model.DIM_SHIP_MODE: [(1, "First Class")],
        model.FACT_ORDER_LINES: [make_fact_row(1)],
        model.ORDER_FEED: [
            line(1, sales="5"),
            line(3, customer_id="C-2"),
            line(1, sales="7", batch_date=FEBRUARY),
            line(2, product_name="Shelf", batch_date=MARCH),
        ],
    }
    return write_source(directory, tables)
