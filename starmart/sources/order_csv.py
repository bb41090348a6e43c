"""Read order exports: Latin-1 CSV files whose column order may vary.

Spark's CSV reader applies a schema by position and assumes one header for all files, which silently
swaps the columns of a reordered file. To avoid that, headers and records are parsed into positional
fields, and columns are then resolved by name against each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_bigint
from starmart.model import ORDER_COLUMNS, ORDER_FILES, ORDER_HEADERS
from starmart.sources.folders import is_archive, with_record_lineage, read_whole_files
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.tables import read_table

ENCODING = "ISO-8859-1"
DEFAULT_COUNTRY = "United States"

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}

# A record ends at the first line break outside a quoted field. The header is the first record.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_HEADER_PATTERN = rf"\A(?:\r?\n)*+{_RECORD_PATTERN}"

# A skewed partition with less CSV text than this does not justify a shuffle.
_MIN_REPARTITION_BYTES = 1 << 20


def read_order_exports(
    spark: SparkSession, path: str, scratch: ScratchDir, multi_line: bool = True
) -> DataFrame:
    """Read records from a CSV file, a directory of them, or a Parquet archive of their contents.

    The result has ``file_id``, ``file_path``, ``record_no`` and the order columns. Order columns
    other than ``row_id`` remain untrimmed strings, and empty or missing values are null.
    """
    if is_archive(path):
        return parse_order_files(
            spark.read.schema(ORDER_FILES.schema).parquet(str(path))
        )
    return read_order_folder(spark, path, scratch, multi_line)


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse whole files (``file_id``, ``content`` and optionally ``file_path``) into records.

    Records are repartitioned before parsing only if the input is skewed, meaning one partition
    holds more than twice the average bytes per core, as happens with a single very large file.
    """
    if "file_path" not in files.columns:
        files = files.selectExpr("*", "string(NULL) AS file_path")
    files = _with_column_positions(
        files.withColumn("text", F.decode("content", ENCODING))
    )
    num_fields, max_partition_bytes, total_bytes = _measure_archive(files)
    raw_records = F.array_remove(
        F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 1), ""
    )
    records = (
        files.withColumn("texts", raw_records)
        # With an inner explode, Spark would infer a filter that splits each file a second time.
        .selectExpr(
            "file_id",
            "file_path",
            "positions",
            "posexplode_outer(texts) AS (record_no, text)",
        ).filter("record_no > 0")
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if max_partition_bytes > max(2 * total_bytes / parallelism, _MIN_REPARTITION_BYTES):
        records = records.repartition(parallelism, "file_id", "record_no")
    return _extract_columns(records, num_fields)


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add the ``positions`` of the order columns, read from the header at the start of ``text``."""
    header = F.concat(F.regexp_extract("text", _HEADER_PATTERN, 1), F.lit(","))
    fields = F.regexp_extract_all(header, F.lit(f"({_FIELD_PATTERN}),"), 1)
    names = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"(.*)"\z', "$1")
    )
    return files.withColumn("header", names).select(
        *files.columns, _find_column_positions("header")
    )


def _measure_archive(files: DataFrame) -> tuple[int, int, int]:
    """Return the number of fields to parse, the largest partition's bytes and the total bytes."""
    partition_stats = files.groupBy(F.spark_partition_id()).agg(
        F.expr("max(array_max(positions)) + 1 AS width"),
        F.expr("sum(octet_length(text)) AS bytes"),
    )
    agg_exprs = ["greatest(max(width), 1)", "nvl(max(bytes), 0)", "nvl(sum(bytes), 0)"]
    return tuple(partition_stats.selectExpr(agg_exprs).first())


def read_order_folder(
    spark: SparkSession, path: str, scratch: ScratchDir, multi_line: bool = True
) -> DataFrame:
    """Read records from the CSV files in a directory, treating path order as delivery order.

    By default each file is read whole, as in an archive, so fields may contain line breaks. If none
    do, pass ``multi_line=False`` to split files of any size across tasks.
    """
    if multi_line:
        files = read_whole_files(spark, path, scratch)
        return parse_order_files(
            files.withColumn("content", F.col("content").cast("binary"))
        )

    # Splitting on LF also handles CRLF and mixed line endings, but leaves a trailing CR to strip.
    text = F.regexp_replace(
        F.decode(F.col("value").cast("binary"), ENCODING), r"\r\z", ""
    )
    lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    lines = with_record_lineage(
        lines.select(text.alias("text")).filter("text != ''"), scratch
    )
    headers = _with_column_positions(lines.filter("record_no = 1")).select(
        "file_id", "positions"
    )
    headers = scratch.materialize(headers)
    (num_fields,) = headers.selectExpr(
        "greatest(max(array_max(positions)) + 1, 1)"
    ).first()
    records = lines.filter("record_no > 1").withColumn(
        "record_no", F.col("record_no") - 1
    )
    return _extract_columns(records.join(headers, "file_id"), num_fields)


def _find_column_positions(header: str) -> Column:
    """Return the 0-based index of each order column in the ``header`` array, or -1 if missing."""
    indexes = (
        f"int(array_position({header}, '{name}')) - 1"
        for name in ORDER_HEADERS.values()
    )
    return F.expr(f"array({', '.join(indexes)}) AS positions")


def _extract_columns(records: DataFrame, num_fields: int) -> DataFrame:
    """Parse the first ``num_fields`` fields of ``text`` and select columns by ``positions``."""
    # Spark handles each missing field as a parse error, which is slow. Pad records to avoid that.
    padded = F.concat("text", F.lit("," * num_fields))
    schema = ", ".join(f"c{index} string" for index in range(num_fields))
    parsed = records.withColumn("cells", F.from_csv(padded, schema, _CSV_OPTIONS))
    fields_df = parsed.selectExpr("*", "array(cells.*) AS record")

    exprs = {
        name: f"get(record, positions[{index}])"
        for index, name in enumerate(ORDER_COLUMNS)
    }
    has_country = f"positions[{ORDER_COLUMNS.index('country')}] >= 0"
    exprs["country"] = f"if({has_country}, {exprs['country']}, '{DEFAULT_COUNTRY}')"
    return fields_df.selectExpr(
        "file_id",
        "file_path",
        "bigint(record_no) AS record_no",
        *(f"{expr} AS {name}" for name, expr in exprs.items()),
    ).withColumn("row_id", parse_bigint("row_id"))


def load_order_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the archived order exports into one table with each record's file ID and position."""
    records = parse_order_files(read_table(spark, source, ORDER_FILES))
    return save(records.drop("file_path"), target)
