"""Parse and validate raw order lines.

A line is valid if no field is null or empty, both dates are valid, the four measures are plain
numbers, and the measures and days to ship fit their column types in the fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, days_between
from starmart.functions.parsing import (
    PLAIN_NUMBER,
    parse_date,
    parse_decimal,
    parse_whole_part,
)
from starmart.model import (
    FRACTION,
    LINEAGE_FIELDS,
    MEASURES,
    MONEY,
    ORDER_COLUMNS,
    ORDER_DATES,
    ORDER_FEED,
    SMALLINT,
)
from starmart.operators.dedup import ARRIVAL, arrival_position
from starmart.operators.joins import KeySet
from starmart.sources.scratch import COMPRESSION_OPTIONS, resolve_output_dir
from starmart.sources.tables import read_for_parsing, read_table

# Maps each parsed column to the column that preserves its raw text.
_RAW_TEXT_COLUMNS = {name: f"{name}_text" for name in (*ORDER_DATES, *MEASURES)}

_LINEAGE_TYPES = {field.name: field.dataType.simpleString() for field in LINEAGE_FIELDS}


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse the dates and measures of every line, preserving the raw text in ``<name>_text``."""
    missing_columns = [name for name in _LINEAGE_TYPES if name not in feed.columns]
    parsed_struct = F.struct(
        parse_date("order_date_text").alias("order_date"),
        parse_date("ship_date_text").alias("ship_date"),
        parse_decimal("sales_text", MONEY).alias("sales"),
        parse_whole_part("quantity_text", SMALLINT).alias("quantity"),
        parse_decimal("discount_text", FRACTION).alias("discount"),
        parse_decimal("profit_text", MONEY).alias("profit"),
    )
    # Without inline(), Spark would copy the parsing into every filter on these columns and rerun it.
    return (
        feed.selectExpr(
            "*",
            *(f"{_LINEAGE_TYPES[name]}(NULL) AS {name}" for name in missing_columns),
        )
        .withColumnsRenamed(_RAW_TEXT_COLUMNS)
        .select("*", F.inline(F.array(parsed_struct)))
        .withColumn("days_to_ship", days_between("order_date", "ship_date"))
    )


def first_validation_error() -> Column:
    """Return a parsed line's first error as ``<reason> <column>``, or null if the line is valid."""
    error_conditions = {"missing row_id": "row_id IS NULL"}
    for name in ORDER_COLUMNS[1:]:
        error_conditions[f"missing {name}"] = (
            f"nvl({_RAW_TEXT_COLUMNS.get(name, name)}, '') = ''"
        )
    for name in ORDER_DATES:
        error_conditions[f"bad_date {name}"] = f"{name} IS NULL"
    for name in MEASURES:
        is_malformed = f"{_RAW_TEXT_COLUMNS[name]} NOT RLIKE r'{PLAIN_NUMBER}'"
        error_conditions[f"bad_number {name}"] = f"{name} IS NULL AND {is_malformed}"
    for name in (*MEASURES, "days_to_ship"):
        error_conditions[f"overflow {name}"] = f"{name} IS NULL"
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, condition in error_conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def prepare_for_load(lines: DataFrame) -> DataFrame:
    """Add date keys, ``source_row_id`` and the arrival position to valid, parsed lines."""
    derived_columns = {f"{name}_key": date_key(name) for name in ORDER_DATES}
    derived_columns[ARRIVAL] = arrival_position("batch_date", "file_id", "line_no")
    selected_df = lines.selectExpr(
        *_LINEAGE_TYPES, *ORDER_COLUMNS, "days_to_ship", "row_id AS source_row_id"
    )
    return selected_df.withColumns(derived_columns)


def get_valid_lines(feed: DataFrame) -> DataFrame:
    """Return the valid lines of a raw feed, parsed and ready to load."""
    return prepare_for_load(parse_lines(feed).filter(first_validation_error().isNull()))


@dataclass(frozen=True)
class ValidatedLines:
    """Result of ``validate_lines``. Every line is in exactly one of ``valid`` and ``rejected``."""

    valid: DataFrame
    rejected: DataFrame
    valid_count: int
    rejected_count: int

    @property
    def row_ids(self) -> KeySet:
        """Source row IDs of the fact rows that the valid lines can affect."""
        return KeySet(self.valid.select("source_row_id"), self.valid_count)


def validate_lines(
    spark: SparkSession, feed: DataFrame, output_dir: str, split: bool = False
) -> ValidatedLines:
    """Parse a feed once and write each line with a ``status`` of valid or rejected.

    Valid lines are stored with parsed types. Rejected lines keep their raw values and get a
    ``reason`` and the failing ``column_name``. With ``split``, the output is partitioned into
    ``status=valid`` and ``status=rejected``, which requires Spark to sort the whole feed.
    """
    validated_df = (
        parse_lines(feed)
        .withColumn("fault", first_validation_error())
        .selectExpr(
            *_LINEAGE_TYPES,
            *ORDER_COLUMNS,
            "days_to_ship",
            *(
                f"if(fault IS NULL, NULL, {name}) AS {name}"
                for name in _RAW_TEXT_COLUMNS.values()
            ),
            "substring_index(fault, ' ', 1) AS reason",
            "substring_index(fault, ' ', -1) AS column_name",
            "if(fault IS NULL, 'valid', 'rejected') AS status",
        )
    )
    validated_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
        ["status"] if split else []
    ).parquet(output_dir)
    stored_df = spark.read.schema(validated_df.schema).parquet(output_dir)
    status_counts = dict(stored_df.groupBy("status").count().collect())
    raw_columns = (
        f"{_RAW_TEXT_COLUMNS.get(name, name)} AS {name}" for name in ORDER_COLUMNS
    )
    return ValidatedLines(
        valid=prepare_for_load(stored_df.filter("status = 'valid'")),
        rejected=stored_df.filter("status = 'rejected'").selectExpr(
            *_LINEAGE_TYPES, *raw_columns, "reason", "column_name"
        ),
        valid_count=status_counts.get("valid", 0),
        rejected_count=status_counts.get("rejected", 0),
    )


def order_feed_typing(spark: SparkSession, source: str) -> DataFrame:
    """Parse each line's dates and measures to warehouse types, nulling only the invalid values."""
    return parse_lines(read_table(spark, source, ORDER_FEED)).select(
        "line_no",
        *ORDER_DATES,
        *(date_key(name).alias(f"{name}_key") for name in ORDER_DATES),
        "days_to_ship",
        *MEASURES,
    )


def order_feed_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the feed partitioned by status and return the first error of each rejected line."""
    feed = read_for_parsing(spark, source, ORDER_FEED)
    lines = validate_lines(spark, feed, resolve_output_dir(spark, target), split=True)
    read_count = read_table(spark, source, ORDER_FEED).count()
    written_count = lines.valid_count + lines.rejected_count
    if written_count != read_count:
        raise RuntimeError(f"{read_count} lines were read but {written_count} written")
    return lines.rejected.select(
        "line_no", "batch_date", "row_id", "reason", "column_name"
    )
