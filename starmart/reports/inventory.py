"""Summaries of warehouse contents, produced at the end of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.model import CATEGORY_PATH, DIM_PRODUCT, DIM_RECOMMENDATIONS, STAR_TABLES
from starmart.operators.constraints import count_nulls
from starmart.operators.star import summarize
from starmart.operators.unions import union_all
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Snapshot


def column_inventory(snapshot: Snapshot) -> DataFrame:
    """Return the position, data type, key role and non-null count of each star schema column."""
    table_dfs = {table: snapshot.read(table) for table in STAR_TABLES}
    columns_df = create_small_df(
        snapshot.spark,
        [
            (
                table.name,
                name,
                position,
                dtype,
                name == table.primary_key,
                name in table.natural_key,
            )
            for table, df in table_dfs.items()
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "table_name string, column_name string, column_no int, data_type string,"
        " is_primary_key boolean, in_natural_key boolean",
    )
    non_null_counts_df = union_all(
        count_nulls(df).selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "rows_checked - null_rows AS filled_rows",
        )
        for table, df in table_dfs.items()
    )
    return columns_df.join(non_null_counts_df, ["table_name", "column_name"])


def category_overview(snapshot: Snapshot) -> DataFrame:
    """Aggregate products, lines, orders, sales and notes per sub-category without double counting."""
    group_columns = list(CATEGORY_PATH)
    note_counts_df = snapshot.read(DIM_RECOMMENDATIONS).groupBy("product_key").count()
    product_counts_df = (
        snapshot.read(DIM_PRODUCT)
        .join(note_counts_df, "product_key", "left")
        .groupBy(*group_columns)
        .agg(F.count("*").alias("products"), F.sum("count").alias("recommendations"))
    )
    return (
        product_counts_df.join(
            summarize(snapshot, group_columns, ["lines", "orders", "total_sales"]),
            group_columns,
            "left",
        )
        .withColumn("total_sales", money("total_sales"))
        .fillna(0, ["lines", "orders", "recommendations"])
        .select(
            *group_columns,
            "products",
            "lines",
            "orders",
            "total_sales",
            "recommendations",
        )
    )
