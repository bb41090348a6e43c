"""Profile every column of the star schema to provide statistics for a data dictionary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import STAR_TABLES
from starmart.operators.joins import TableStats
from starmart.operators.unions import union_all
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Warehouse

# SQL templates by type: encode a value as an order-preserving bigint, and decode it to a string.
_NUMERIC_CONVERSIONS = {
    "long": ("{}", "string({})"),
    "short": ("{}", "string({})"),
    "decimal": ("{} * 10000", "string({} * 0.0001)"),
    "date": ("unix_date({})", "string(date_from_unix_date(int({})))"),
    "boolean": ("int({})", "string({} = 1)"),
}
_COLUMN_KEY = ["table_name", "column_name"]

# Up to this many cells can always share an aggregation, so a small warehouse needs only one.
_SHARED_CELLS = 2_000_000


def _unpivot(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot to one row per cell in a single scan, with the value in ``number`` or ``text``."""

    def build_stack_args(name: str, type_name: str) -> str:
        if type_name in _NUMERIC_CONVERSIONS:
            return f"'{name}', bigint({_NUMERIC_CONVERSIONS[type_name][0].format(name)}), string(NULL)"
        return f"'{name}', bigint(NULL), {name}"

    stack_args = [
        build_stack_args(field.name, field.dataType.typeName()) for field in df.schema
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, text)"
    return df.selectExpr(f"'{table_name}' AS table_name", stack_expr)


def _format_value_sql(struct_column: str) -> str:
    number_field = f"{struct_column}.number"
    cases = (
        f"WHEN '{type_name}' THEN {template.format(number_field)}"
        for type_name, (_, template) in _NUMERIC_CONVERSIONS.items()
    )
    return f"CASE kind {' '.join(cases)} ELSE {struct_column}.text END"


def _batch_columns(row_counts: Mapping[str, int]) -> Iterator[dict[str, list[str]]]:
    """Yield batches of column names, keyed by table.

    A batch's cell count is capped at the largest table's row count or ``_SHARED_CELLS``, whichever
    is greater.
    """
    max_cells = max([_SHARED_CELLS, *row_counts.values()])
    batch = defaultdict(list)
    cell_count = 0
    for table in STAR_TABLES:
        row_count = row_counts.get(table.name, 0)
        for name in table.columns:
            if cell_count + row_count > max_cells:
                yield batch
                batch, cell_count = defaultdict(list), 0
            batch[table.name].append(name)
            cell_count += row_count
    yield batch


def _compute_column_stats(
    tables: Mapping[str, DataFrame], columns_by_table: Mapping[str, list[str]]
) -> DataFrame:
    return (
        union_all(
            _unpivot(tables[table].select(names), table)
            for table, names in columns_by_table.items()
        )
        .groupBy(*_COLUMN_KEY, "number", "text")
        .count()
        .groupBy(_COLUMN_KEY)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min(struct(number, text)) AS lowest"),
            F.expr("max(struct(number, text)) AS highest"),
            F.expr("min(struct(-count AS rarity, number, text)) AS top"),
        )
    )


def star_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct count, min, max and mode of every column in the star schema.

    Values are ordered by their native type and returned as strings. Ties for the mode resolve to
    the lowest value. Columns of empty tables are included.

    Each task holds every distinct value it encounters, so the columns of a large table are scanned
    and aggregated separately.
    """
    warehouse = Warehouse.open(spark, source)
    tables = {table.name: warehouse.read(table) for table in STAR_TABLES}
    table_stats = TableStats.of_each({name: df.select() for name, df in tables.items()})
    column_batches = _batch_columns(
        {name: stats.rows for name, stats in table_stats.items()}
    )
    column_stats_df = union_all(
        _compute_column_stats(tables, batch) for batch in column_batches
    )
    schema_columns = [
        (table.name, field.name, field.dataType.typeName())
        for table in STAR_TABLES
        for field in table.fields
    ]
    columns_df = create_small_df(
        spark, schema_columns, "table_name string, column_name string, kind string"
    )
    return columns_df.join(column_stats_df, _COLUMN_KEY, "left").selectExpr(
        *_COLUMN_KEY,
        "coalesce(row_count, 0) AS row_count",
        "coalesce(distinct_values, 0) AS distinct_values",
        f"{_format_value_sql('lowest')} AS min_value",
        f"{_format_value_sql('highest')} AS max_value",
        f"{_format_value_sql('top')} AS top_value",
        "coalesce(-top.rarity, 0) AS top_rows",
    )
