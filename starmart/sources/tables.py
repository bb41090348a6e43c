"""Read plain Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from starmart.model import Table
from starmart.sources import files

# A Parquet file of up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10


def table_path(base_dir: str, table: Table) -> str:
    """Return the table's path under ``base_dir``. The table may be a file or a directory."""
    return f"{base_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read ``<base_dir>/<table name>.parquet``."""
    return spark.read.schema(table.schema).parquet(table_path(base_dir, table))


def read_for_parsing(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Like ``read_table``, for raw input that is much more expensive to process than to read.

    One or two small files cannot be split and would be processed on a single core, so such input is
    repartitioned first. Large input already has enough splits and is never shuffled.
    """
    df = read_table(spark, base_dir, table)
    file_count, total_bytes = files.measure(spark, table_path(base_dir, table))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    if total_bytes > _ROW_GROUP_BYTES or num_partitions <= 2 * file_count:
        return df
    return df.repartition(num_partitions, table.columns[0])


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting a Python worker."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
