"""Track file order and record order within each file, which Spark's readers do not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.numbering import number_rows
from starmart.sources.scratch import ScratchDir


def is_archive(path: str) -> bool:
    """Return whether ``path`` is a Parquet archive of file contents rather than raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_whole_files(spark: SparkSession, path: str, scratch: ScratchDir) -> DataFrame:
    """Read each file as one row of ``file_id``, ``file_path`` and byte-for-byte ``content``."""
    listing = spark.read.load(str(path), format="binaryFile", recursiveFileLookup=True)
    file_ids = _number_files(listing.select("_metadata.file_path"), scratch)
    text_df = spark.read.text(str(path), wholetext=True, recursiveFileLookup=True)
    contents = text_df.selectExpr("_metadata.file_path", "value AS content")
    return contents.join(file_ids, "file_path").select(
        "file_id", "file_path", "content"
    )


def _number_files(paths: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign a 1-based ``file_id`` in natural sort order of the paths: 2.csv before 10.csv."""
    decoded = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    padded = F.regexp_replace(decoded, "([0-9]+)", f"{'0' * 20}$1")
    sort_key = F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
    return number_rows(paths, [sort_key, "file_path"], "file_id", scratch)


def with_record_lineage(scan_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``file_id``, ``file_path`` and ``record_no`` to the records of a file scan.

    Files are numbered from 1 by path, and records from 1 within their file. Numbering sorts only
    one row per file block, so a large file can still be split across tasks.
    """
    block_keys = ["file_path", "block_start"]
    records = scratch.materialize(
        scan_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_no",
            "*",
        )
    )
    window = Window.partitionBy("file_path").orderBy("block_start")
    first_record_no = F.sum("records").over(window) - F.col("records") + 1
    offsets = (
        records.groupBy(*block_keys)
        .agg(F.count("*").alias("records"), F.min("read_no").alias("first_read_no"))
        .select(*block_keys, (first_record_no - F.col("first_read_no")).alias("shift"))
    )
    file_ids = _number_files(records.select("file_path").distinct(), scratch)
    return records.join(
        scratch.materialize(offsets.join(file_ids, "file_path")), block_keys
    ).selectExpr(
        "file_id", "file_path", "read_no + shift AS record_no", *scan_df.columns
    )
