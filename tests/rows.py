"""Builders for small test input tables. All names, places and URLs are fictional."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart import model
from starmart.model import (
    NOTE_FILES,
    ORDER_FEED,
    ORDER_FILES,
    PRODUCT_NOTES,
    STAR_TABLES,
    Table,
)

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def line(row_id: int | None, **cells) -> dict:
    """Build a valid raw order line, overriding the defaults with the given column values."""
    return {
        "batch_date": JANUARY,
        "row_id": row_id,
        "order_id": "O-1",
        "order_date": "1/8/2016",
        "ship_date": "1/10/2016",
        "ship_mode": "First Class",
        "customer_id": "C-1",
        "customer_name": "Ada Quill",
        "segment": "Consumer",
        "country": "United States",
        "city": "Elmby",
        "state": "Norland",
        "postal_code": "01234",
        "region": "East",
        "product_id": "P-1",
        "product_name": "Desk",
        "category": "Furniture",
        "sub_category": "Worktops",
        "sales": "10",
        "quantity": "1",
        "discount": "0",
        "profit": "2",
        **cells,
    }


def in_year(row_id: int, year: int, **cells) -> dict:
    """Build a valid raw order line with order and ship dates in the given year."""
    return line(row_id, order_date=f"6/1/{year}", ship_date=f"6/3/{year}", **cells)


def to_csv_bytes(*lines: dict) -> bytes:
    text = io.StringIO()
    writer = csv.DictWriter(text, model.ORDER_COLUMNS, extrasaction="ignore")
    writer.writerows([model.ORDER_HEADERS, *lines])
    return text.getvalue().encode("latin-1")


def make_fact_row(key: int, **overrides) -> dict:
    """Build a fact table row with the given overrides. Amounts may be passed as strings."""
    row = {
        "order_line_key": key,
        "source_row_id": key,
        "order_id": f"O-{key}",
        "order_date_key": 20160108,
        "ship_date_key": 20160110,
        **dict.fromkeys(
            ("customer_key", "product_key", "geography_key", "ship_mode_key"), 1
        ),
        "sales": 10,
        "quantity": 1,
        "discount": 0,
        "profit": 2,
        "days_to_ship": 2,
        **overrides,
    }
    return row | {name: Decimal(row[name]) for name in ("sales", "discount", "profit")}


def make_calendar_row(day: date) -> tuple:
    return (
        int(f"{day:%Y%m%d}"),
        day,
        day.isoweekday(),
        f"{day:%A}",
        day.day,
        int(f"{day:%j}"),
        day.isocalendar().week,
        day.month,
        f"{day:%B}",
        (day.month + 2) // 3,
        day.year,
        day.weekday() > 4,
    )


def entry(
    text: str | None = "Sturdy.", kind: str | None = "description", url="a.example"
) -> dict:
    return {"recommendation_type": kind, "recommendation_text": text, "source_url": url}


def note(product: int | str | None, *entries: dict | None, **fields) -> dict:
    """Build a product note that references its product by key or by name."""
    product_field = "product_name" if isinstance(product, str) else "product_key"
    return {
        "run_date": JANUARY,
        product_field: product,
        "recommendations": list(entries),
        **fields,
    }


def create_arrow_table(table: Table, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Tuples must include every column. Dicts may omit the first column, which defaults to the
    1-based row number.
    """
    columns = table.columns
    records = [
        (
            {columns[0]: row_number, **row}
            if isinstance(row, dict)
            else dict(zip(columns, row))
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, *rows: dict | tuple) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, list(rows)), table.schema)


def create_order_feed_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return create_df(spark, ORDER_FEED, *lines)


def notes(spark: SparkSession, *documents: dict) -> DataFrame:
    return create_df(spark, PRODUCT_NOTES, *documents)


def write_source(source_dir: Path, tables: dict[Table, list]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(exist_ok=True)
    for table in (*STAR_TABLES, ORDER_FEED, PRODUCT_NOTES, ORDER_FILES, NOTE_FILES):
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            source_dir / f"{table.name}.parquet",
        )
    return str(source_dir)


def read_rows(source_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
