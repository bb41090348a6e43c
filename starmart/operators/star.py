"""Star schema queries: join order lines to dimensions and aggregate metrics by any attribute."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import to_date_key
from starmart.functions.metrics import ADDITIVE_COLUMNS, DISTINCT_METRICS, metrics
from starmart.model import FACT_ORDER_LINES, StarTable
from starmart.operators.joins import (
    fits_broadcast,
    find_skewed_keys,
    is_auto_broadcast,
    salted_join,
)
from starmart.sources.warehouse import Snapshot

# Maps each attribute to its foreign key in the fact table and its column in the dimension. Calendar
# attributes describe the order date, or the ship date if they have the prefix ``ship_``.
ATTRIBUTES = {
    (f"ship_{name}" if key == "ship_date_key" else name): (key, name)
    for key, dimension in FACT_ORDER_LINES.references.items()
    for name in dimension.columns[1:]
}

# Foreign keys to the dimensions that grow with the business and can be too large to broadcast.
_GROWING_DIMENSION_KEYS = [
    key for key, dimension in FACT_ORDER_LINES.references.items() if dimension.grows
]

# Conservative size estimate for a dimension row that has not been written yet.
_BYTES_PER_ROW = 200


def read_order_lines(snapshot: Snapshot) -> DataFrame:
    """Read the fact table with its partition column and the line counters that metrics sum."""
    counters = ["1 AS lines", "int(profit < 0) AS loss_lines"]
    return snapshot.scan(FACT_ORDER_LINES).selectExpr("*", *counters)


def placed_between(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to lines ordered from ``first`` to ``last`` inclusive, pruning partitions by year."""
    return lines.filter(F.col("order_year").between(first.year, last.year)).filter(
        F.col("order_date_key").between(to_date_key(first), to_date_key(last))
    )


def shipped_between(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Filter to lines shipped from ``first`` to ``last`` inclusive, regardless of order date."""
    return lines.filter(
        F.col("ship_date_key").between(to_date_key(first), to_date_key(last))
    )


def filter_order_lines(lines: DataFrame, col_name: str, value: int | str) -> DataFrame:
    """Filter to lines where ``col_name`` equals ``value``. Order date filters prune by year."""
    if col_name == "order_date_key":
        lines = lines.filter(F.col("order_year") == value // 10000)
    return lines.filter(F.col(col_name) == value)


def is_broadcast_dimension(
    snapshot: Snapshot, dim: StarTable, new_rows: int = 0
) -> bool:
    """Return whether Spark would auto-broadcast the dimension after adding ``new_rows`` rows."""
    return is_auto_broadcast(
        snapshot.spark, snapshot.size(dim) + new_rows * _BYTES_PER_ROW
    )


def find_keys_to_salt(
    lines: DataFrame,
    snapshot: Snapshot,
    dim: StarTable,
    keys: Sequence[str],
    new_rows: int = 0,
) -> list[tuple[int, int]]:
    """Return the skewed join keys of ``lines``, or an empty list if the dimension is broadcast."""
    return (
        []
        if is_broadcast_dimension(snapshot, dim, new_rows)
        else find_skewed_keys(lines, keys)
    )


def with_attributes(
    lines: DataFrame,
    snapshot: Snapshot,
    attributes: Collection[str],
    how: str = "inner",
    measure: bool = False,
) -> DataFrame:
    """Add dimension attributes, joining only the dimensions needed.

    Spark broadcasts dimensions whose files are small enough. Larger ones use a shuffle join, with
    skewed keys salted by row ID; pre-aggregated rows have neither row IDs nor skewed keys. Growing
    dimensions are joined first, while the rows are still narrow.

    Set ``measure`` when shuffling the lines is expensive. It takes an extra pass to size the
    requested columns of a large dimension, and broadcasts that projection if it is small enough.
    """
    cols_by_key = defaultdict(list)
    joined_df = lines
    row_id = "source_row_id"
    for name in attributes:
        key, dim_col = ATTRIBUTES[name]
        cols_by_key[key].append(f"{dim_col} AS {name}")
    for key in sorted(cols_by_key, key=lambda fk: fk not in _GROWING_DIMENSION_KEYS):
        dim = FACT_ORDER_LINES.references[key]
        dim_df = snapshot.read(dim).selectExpr(
            f"{dim.primary_key} AS {key}", *cols_by_key[key]
        )
        if (
            measure
            and not is_broadcast_dimension(snapshot, dim)
            and fits_broadcast(dim_df)
        ):
            joined_df = joined_df.join(F.broadcast(dim_df), key, how)
            continue
        skewed = (
            find_keys_to_salt(lines, snapshot, dim, [key])
            if row_id in lines.columns
            else []
        )
        joined_df = salted_join(joined_df, dim_df, [key], how, skewed, row_id)
    return joined_df


def pre_aggregate(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the additive measures per group, keeping their column names so metrics still apply."""
    measures = [
        name for name in ADDITIVE_COLUMNS if name in lines.columns and name not in by
    ]
    return lines.groupBy(*by).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def summarize(
    snapshot: Snapshot,
    by: Sequence[str],
    metric_names: Sequence[str],
    lines: DataFrame | None = None,
) -> DataFrame:
    """Compute the named metrics, grouped by the dimension attributes or line columns in ``by``.

    When the metrics are additive, lines are first pre-aggregated by customer or product, so the
    join to that dimension avoids both the full fact table and its skewed keys.
    """
    lines = read_order_lines(snapshot) if lines is None else lines
    missing = [name for name in by if name not in lines.columns]
    deferred = [
        name for name in missing if ATTRIBUTES[name][0] in _GROWING_DIMENSION_KEYS
    ]
    join_keys = {ATTRIBUTES[name][0] for name in deferred}
    if len(join_keys) == 1 and not set(metric_names) & set(DISTINCT_METRICS):
        lines = with_attributes(
            lines, snapshot, [name for name in missing if name not in deferred]
        )
        lines = pre_aggregate(lines, sorted(join_keys | set(by) - set(deferred)))
        missing = deferred
    return (
        with_attributes(lines, snapshot, missing)
        .groupBy(*by)
        .agg(*metrics(*metric_names))
    )
