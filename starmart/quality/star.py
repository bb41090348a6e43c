"""Data quality checks on the stored star schema: constraints and expectations loads don't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics, money
from starmart.model import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_RECOMMENDATIONS,
    DIM_SHIP_MODE,
    FACT_ORDER_LINES,
    MEASURES,
    PRODUCT_NOTES,
    RECOMMENDATION_TYPES,
    STAR_TABLES,
    StarTable,
)
from starmart.operators.constraints import (
    count_nulls,
    get_parent_keys,
    repeated_keys,
    count_foreign_keys,
)
from starmart.operators.star import read_order_lines, summarize
from starmart.operators.unions import union_all
from starmart.sources.tables import read_table, create_small_df
from starmart.sources.warehouse import Snapshot, Warehouse

# The values that the business expects in these columns. Not enforced at load time.
DOCUMENTED_VALUES = {
    (DIM_CUSTOMER, "segment"): ("Consumer", "Corporate", "Home Office"),
    (DIM_PRODUCT, "category"): ("Furniture", "Office Supplies", "Technology"),
    (DIM_GEOGRAPHY, "region"): ("East", "West", "Central", "South"),
    (DIM_SHIP_MODE, "ship_mode"): (
        "Standard Class",
        "Second Class",
        "First Class",
        "Same Day",
    ),
    (DIM_RECOMMENDATIONS, "recommendation_type"): RECOMMENDATION_TYPES,
}
DOCUMENTED_DISCOUNTS = (Decimal("0"), Decimal("0.8"))


def not_null_check(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each column of the star schema. Every column is required."""
    snapshot = Warehouse.open(spark, source)
    return union_all(
        count_nulls(snapshot.read(table)).selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "rows_checked",
            "null_rows",
            "null_rows = 0 AS passed",
        )
        for table in STAR_TABLES
    )


def unique_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate values and affected rows for each primary and natural key."""
    snapshot = Warehouse.open(spark, source)
    return union_all(
        repeated_keys(snapshot.read(table), key_columns).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key_kind}' AS key_kind",
            f"'{','.join(key_columns)}' AS key_columns",
            "count(*) AS repeated_keys",
            "coalesce(sum(copies), 0) AS repeated_rows",
            "count(*) = 0 AS passed",
        )
        for table in STAR_TABLES
        for key_kind, key_columns in table.unique_keys.items()
    )


def _count_key_usage(
    snapshot: Snapshot, child_df: DataFrame, references: Mapping[str, StarTable]
) -> DataFrame:
    """Return all child and parent keys with their ``child_rows`` count and ``known`` flag."""
    parent_keys_df = get_parent_keys(snapshot, references).withColumn(
        "known", F.lit(True)
    )
    return count_foreign_keys(child_df, references).join(
        parent_keys_df, ["child_column", "key"], "full"
    )


def foreign_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Count orphans and unused parent rows per foreign key in the star schema and incoming notes.

    Child tables are aggregated to one row per key before being joined to their parent.
    """
    snapshot = Warehouse.open(spark, source)
    child_tables = [
        *(
            (table, snapshot.read(table), table.references)
            for table in STAR_TABLES
            if table.references
        ),
        (
            PRODUCT_NOTES,
            read_table(spark, source, PRODUCT_NOTES),
            {"product_key": DIM_PRODUCT},
        ),
    ]
    key_usage_df = union_all(
        _count_key_usage(snapshot, child_df, references).withColumn(
            "child_table", F.lit(table.name)
        )
        for table, child_df, references in child_tables
    )
    counts_df = key_usage_df.groupBy("child_table", "child_column").agg(
        F.expr("sum(child_rows) AS rows_checked"),
        F.expr("sum(child_rows) FILTER (WHERE known IS NULL) AS orphan_rows"),
        F.expr("count_if(known IS NULL) AS orphan_keys"),
        F.expr("count_if(child_rows IS NULL) AS unused_parent_rows"),
    )
    foreign_keys = [
        (table.name, column, parent.name)
        for table, _, references in child_tables
        for column, parent in references.items()
    ]
    return (
        create_small_df(
            spark,
            foreign_keys,
            "child_table string, child_column string, parent_table string",
        )
        .join(counts_df, ["child_table", "child_column"], "left")
        .fillna(0)
        .withColumn("passed", F.expr("orphan_rows = 0"))
    )


def ambiguous_natural_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return non-unique product IDs, product names and postal codes, with their sales.

    A report that uses one of these as its only join key would count those sales more than once.
    """
    snapshot = Warehouse.open(spark, source)

    def unpivot_with_sales(dimension: StarTable, columns: list[str]) -> DataFrame:
        sales_df = summarize(
            snapshot, [dimension.primary_key], ["lines", "total_sales"]
        )
        joined_df = snapshot.read(dimension).join(
            sales_df, dimension.primary_key, "left"
        )
        return joined_df.unpivot(
            ["lines", "total_sales"], columns, "column_name", "shared_value"
        )

    product_values_df = unpivot_with_sales(DIM_PRODUCT, ["product_id", "product_name"])
    values_df = product_values_df.union(
        unpivot_with_sales(DIM_GEOGRAPHY, ["postal_code"])
    )
    return (
        values_df.groupBy("column_name", "shared_value")
        .agg(
            F.count("*").alias("dimension_rows"),
            *metrics("lines"),
            money("sum(total_sales)").alias("total_sales"),
        )
        .filter("dimension_rows > 1")
    )


def fact_grain_check(spark: SparkSession, source: str) -> DataFrame:
    """Find products on multiple lines of one order. ``same_measures`` flags possible duplicates."""
    same_measures_sql = " AND ".join(
        f"min({measure}) = max({measure})" for measure in MEASURES
    )
    return (
        read_order_lines(Warehouse.open(spark, source))
        .groupBy("order_id", "product_key")
        .agg(
            *metrics("lines"),
            F.min("source_row_id").alias("first_source_row_id"),
            *metrics("units", "total_sales"),
            F.expr(same_measures_sql).alias("same_measures"),
        )
        .filter("lines > 1")
    )


def documented_values_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and distinct values that fall outside each column's documented values."""
    snapshot = Warehouse.open(spark, source)
    conditions = {
        table_column: F.col(table_column[1]).isin(*values)
        for table_column, values in DOCUMENTED_VALUES.items()
    }
    conditions[FACT_ORDER_LINES, "discount"] = F.col("discount").between(
        *DOCUMENTED_DISCOUNTS
    )
    return union_all(
        snapshot.read(table)
        .select(F.when(~is_expected, F.col(column)).alias("outside"))
        .selectExpr(
            f"'{column}' AS column_name",
            "count(*) AS rows_checked",
            "count(outside) AS rows_outside",
            "count(DISTINCT outside) AS values_outside",
        )
        for (table, column), is_expected in conditions.items()
    )
