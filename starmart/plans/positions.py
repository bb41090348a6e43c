"""Track the latest feed position of each star schema row, separately from its values.

A line that is resent unchanged still takes precedence over older lines that arrive later. Storing
positions in a narrow, append-only table avoids rewriting the fact and dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import STAR_TABLES, StarTable, Table
from starmart.operators.dedup import VERSION, VERSION_FIELD
from starmart.operators.merge import IS_NEWER

POSITION_TABLES: dict[StarTable, Table] = {
    table: Table(
        f"{table.name}_positions",
        f"The feed positions that rows of {table.name} were loaded from. The highest counts.",
        (*(table.schema[name] for name in table.match_key), VERSION_FIELD),
    )
    for table in STAR_TABLES
    if table.overwrites
}


def get_latest_positions(positions_df: DataFrame) -> DataFrame:
    """Return the highest feed position for each key."""
    return positions_df.groupBy(positions_df.columns[:-1]).agg(
        F.max(VERSION).alias(VERSION)
    )


def mark_newer(
    source_df: DataFrame, positions_df: DataFrame | None, out_of_order: bool
) -> DataFrame:
    """Add ``IS_NEWER``: whether a row's position exceeds all recorded positions for its key.

    Rows without a batch date, such as CSV exports, cannot be ordered against other batches.
    Unless ``out_of_order`` is set, they are never marked newer and their position is not recorded.
    """
    has_position = "true" if out_of_order else f"{VERSION}.batch != 0"
    if positions_df is None:
        return source_df.withColumn(IS_NEWER, F.expr(has_position))
    latest_df = get_latest_positions(positions_df).withColumnRenamed(VERSION, "known")
    is_newer = F.expr(f"{has_position} AND (known IS NULL OR {VERSION} > known)")
    return source_df.join(latest_df, positions_df.columns[:-1], "left").withColumn(
        IS_NEWER, is_newer
    )
