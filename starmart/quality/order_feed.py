"""Data quality checks and dry-run load audits for the order feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import concat_matching_names
from starmart.model import (
    FACT_ORDER_LINES,
    KEYED_DIMENSIONS,
    MEASURES,
    ORDER_COLUMNS,
    ORDER_DATES,
    ORDER_FEED,
    StarTable,
)
from starmart.operators.constraints import repeated_keys
from starmart.operators.dedup import deduplicate_keep_last
from starmart.operators.joins import filter_by_keys
from starmart.operators.star import with_attributes
from starmart.operators.unions import union_all
from starmart.plans.screening import (
    first_validation_error,
    parse_lines,
    get_valid_lines,
)
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse

_NATURAL_KEY_COLUMNS = [name for dim in KEYED_DIMENSIONS for name in dim.natural_key]


def _dimension_label(dimension: StarTable) -> str:
    return dimension.name.removeprefix("dim_")


def _pad_key_to_pair(key_columns: Sequence[str]) -> list[str]:
    """Pad a one- or two-column string key to two columns so that all keys can share a shuffle."""
    first, second, *_ = (*key_columns, "string(NULL)")
    return [f"{first} AS key_first", f"{second} AS key_second"]


def _struct_array_sql(struct_fields: Sequence[Sequence[str]]) -> str:
    """Build SQL for an array of structs from each struct's aliased field expressions."""
    structs = (f"struct({', '.join(fields)})" for fields in struct_fields)
    return f"array({', '.join(structs)})"


def feed_not_null_check(spark: SparkSession, source: str) -> DataFrame:
    """Count null and empty values per batch and column; ``passed`` is true if there are none."""
    count_exprs = [
        [
            f"'{name}' AS column_name",
            f"count_if({name} IS NULL) AS null_cells",
            f"count_if(string({name}) = '') AS empty_cells",
        ]
        for name in ORDER_COLUMNS
    ]
    return (
        read_table(spark, source, ORDER_FEED)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("lines"),
            F.expr(_struct_array_sql(count_exprs)).alias("counts"),
        )
        .selectExpr("batch_date", "lines", "inline(counts)")
        .select("batch_date", "column_name", "lines", "null_cells", "empty_cells")
        .withColumn("passed", F.expr("null_cells = 0 AND empty_cells = 0"))
    )


def duplicate_row_id_check(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate row IDs within each batch. ``versions`` is 1 for harmless exact duplicates.

    Duplicates are first detected by ID alone, so only their lines need a full comparison.
    """
    feed = read_table(spark, source, ORDER_FEED)
    key_columns = ["batch_date", "row_id"]
    with ScratchDir(spark) as scratch:
        duplicate_keys_df = scratch.materialize(
            repeated_keys(feed.filter("row_id IS NOT NULL"), key_columns)
        )
        return save(
            feed.join(duplicate_keys_df, key_columns, "left_semi")
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("copies"),
                F.count_distinct(F.struct(*ORDER_COLUMNS[1:])).alias("versions"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
        )


def unresolved_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines with no match in the stored dimension, per batch and dimension key.

    ``first_failure`` marks the key on which a fact-only load would fail.
    """
    warehouse = Warehouse.open(spark, source)
    key_exprs = [
        [
            f"{index} AS turn",
            f"'{dim.primary_key}' AS key_name",
            *_pad_key_to_pair(dim.natural_key),
        ]
        for index, dim in enumerate(KEYED_DIMENSIONS)
    ]
    feed_keys_df = (
        read_table(spark, source, ORDER_FEED)
        .selectExpr("batch_date", f"inline({_struct_array_sql(key_exprs)})")
        .groupBy("batch_date", "turn", "key_name", "key_first", "key_second")
        .count()
    )
    dimension_keys_df = union_all(
        warehouse.read(dim).selectExpr(*fields)
        for dim, fields in zip(KEYED_DIMENSIONS, key_exprs)
    ).distinct()
    join_condition = F.expr(
        "asked.turn = known.turn AND asked.key_first = known.key_first"
        " AND asked.key_second <=> known.key_second"
    )
    first_failure_index = F.min(F.expr("if(unresolved_lines > 0, turn, NULL)"))
    return (
        feed_keys_df.alias("asked")
        .join(dimension_keys_df.alias("known"), join_condition, "left")
        .groupBy("batch_date", "asked.turn", "asked.key_name")
        .agg(
            F.expr("sum(count) AS lines"),
            F.expr("sum(nvl2(known.turn, 0, count)) AS unresolved_lines"),
        )
        .withColumn(
            "first_failure",
            first_failure_index.over(Window.partitionBy("batch_date")).eqNullSafe(
                F.col("turn")
            ),
        )
        .drop("turn")
    )


def order_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count lines read, lines rejected and distinct rows submitted to each table, per batch.

    Each valid line is exploded into its target table keys, so the feed is parsed once and all six
    distinct counts share one shuffle.
    """
    metric_keys = [
        *(("date_rows", [f"string(unix_date({name}))"]) for name in ORDER_DATES),
        *(
            (f"{_dimension_label(dim)}_rows", dim.natural_key)
            for dim in KEYED_DIMENSIONS
        ),
        ("fact_rows", ["string(row_id)"]),
    ]
    keys_sql = _struct_array_sql(
        [[f"'{metric}' AS kind", *_pad_key_to_pair(key)] for metric, key in metric_keys]
    )
    return (
        parse_lines(read_table(spark, source, ORDER_FEED))
        .select(
            "batch_date",
            F.inline_outer(F.when(first_validation_error().isNull(), F.expr(keys_sql))),
        )
        .groupBy("batch_date", "kind", "key_first", "key_second")
        .count()
        .groupBy("batch_date")
        .agg(
            F.expr(
                "sum(if(kind IS NULL OR kind = 'fact_rows', count, 0)) AS lines_read"
            ),
            F.expr("sum(if(kind IS NULL, count, 0)) AS lines_rejected"),
            *(
                F.expr(f"count_if(kind = '{metric}') AS {metric}")
                for metric in dict(metric_keys)
            ),
        )
    )


def attribute_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customers, products and locations with conflicting attributes within a batch.

    The load keeps the first line; ``overruled_lines`` counts the lines that conflict with it.
    """
    dimension_exprs = [
        [
            f"'{_dimension_label(dim)}' AS dimension",
            *_pad_key_to_pair(dim.natural_key),
            f"array({', '.join(dim.attributes)}) AS attributes",
        ]
        for dim in KEYED_DIMENSIONS
        if dim.attributes
    ]
    group_keys = ["batch_date", "dimension", "key_first", "key_second"]
    return (
        get_valid_lines(read_table(spark, source, ORDER_FEED))
        .selectExpr(
            "batch_date", "line_no", f"inline({_struct_array_sql(dimension_exprs)})"
        )
        .groupBy(*group_keys, "attributes")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .groupBy(*group_keys)
        .agg(
            F.expr("min(line_no) AS winning_line_no"),
            F.expr("sum(lines) AS lines"),
            F.expr("count(*) AS variants"),
            F.expr("sum(lines) - min_by(lines, line_no) AS overruled_lines"),
        )
        .filter("variants > 1")
    )


def fact_change_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview each row ID's change type (insert, update or unchanged) and sales delta.

    Natural keys are added to stored rows before the join, so feed lines are shuffled only once.
    """
    warehouse = Warehouse.open(spark, source)
    column_groups = {
        "order_id": ["order_id"],
        **{name: [f"{name}_key"] for name in ORDER_DATES},
        **{_dimension_label(dim): dim.natural_key for dim in KEYED_DIMENSIONS},
        **{name: [name] for name in MEASURES},
    }
    compared_columns = [name for names in column_groups.values() for name in names]
    feed = read_table(spark, source, ORDER_FEED)
    stored_df = filter_by_keys(
        warehouse.read(FACT_ORDER_LINES), feed.selectExpr("row_id AS source_row_id")
    )
    stored_df = with_attributes(stored_df, warehouse, _NATURAL_KEY_COLUMNS, how="left")
    joined_df = (
        deduplicate_keep_last(
            get_valid_lines(feed), ["source_row_id"], compared_columns
        )
        .select("source_row_id", F.struct(*compared_columns).alias("new"))
        .join(stored_df, "source_row_id", "left")
    )
    differences = concat_matching_names(
        {
            label: F.expr(
                " OR ".join(f"new.{name} IS DISTINCT FROM {name}" for name in names)
            )
            for label, names in column_groups.items()
        }
    )
    return joined_df.withColumn("differences", differences).selectExpr(
        "source_row_id AS row_id",
        "CASE WHEN order_line_key IS NULL THEN 'insert' WHEN differences != '' THEN 'update'"
        " ELSE 'unchanged' END AS change_type",
        "nvl2(order_line_key, differences, '') AS changed_columns",
        "CAST(new.sales - coalesce(sales, 0) AS decimal(13,4)) AS sales_delta",
    )
