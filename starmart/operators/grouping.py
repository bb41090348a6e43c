"""Rollups and cubes with exact distinct counts, without replicating input rows per grouping set.

Spark's built-in ``cube`` expands its input once per grouping set, and again for each distinct
count, before the shuffle: 24x for three dimensions and two counts. These operators pre-aggregate
the order lines and expand only the small result.

A *cell* is one combination of values across all dimensions. Dimensions must be non-null,
low-cardinality columns, such as region or category, so the cell count does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.metrics import DISTINCT_METRICS, METRICS
from starmart.operators.star import pre_aggregate
from starmart.operators.unions import union_all

GroupingSet = Sequence[str]


def rollup(
    order_lines: DataFrame, hierarchy: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate ``metrics`` for every prefix of ``hierarchy``, omitting groups without rows.

    ``depth`` is the length of the prefix.
    """
    grouping_sets = [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
    depth_sql = " + ".join(f"int({dim} IS NOT NULL)" for dim in hierarchy)
    return _aggregate_grouping_sets(
        order_lines, hierarchy, grouping_sets, metrics
    ).selectExpr(f"{depth_sql} AS depth", "*")


def cube(
    order_lines: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate ``metrics`` for every subset of ``dimensions``; null marks a rolled-up one."""
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return _aggregate_grouping_sets(order_lines, dimensions, grouping_sets, metrics)


def _aggregate_grouping_sets(
    order_lines: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[GroupingSet],
    metrics: Sequence[str],
) -> DataFrame:
    sums = pre_aggregate(order_lines, dimensions)
    cells = sums.withColumn("cell", F.struct(*dimensions))
    measure_columns = sums.columns[len(dimensions) :]
    partials = [
        cells.selectExpr(
            f"inline({_grouping_rows_sql(dimensions, grouping_sets)})", *measure_columns
        )
    ]
    partials += [
        _partial_distinct_counts(order_lines, dimensions, grouping_sets, name)
        for name in metrics
        if name in DISTINCT_METRICS
    ]
    metric_sql = METRICS | {name: f"sum({name})" for name in DISTINCT_METRICS}
    agg_exprs = [F.expr(f"{metric_sql[name]} AS {name}") for name in metrics]
    return union_all(partials).groupBy(*dimensions).agg(*agg_exprs)


def _partial_distinct_counts(
    order_lines: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[GroupingSet],
    metric: str,
) -> DataFrame:
    """Compute partial distinct counts that can be summed per output row.

    Values (e.g. order IDs) that occur in the same set of cells contribute to the same output rows.
    They are counted per cell set, and that count is added once to each row covering any such cell.
    """
    output_rows_sql = f"flatten(transform(cells, cell -> {_grouping_rows_sql(dimensions, grouping_sets)}))"
    return (
        order_lines.groupBy(DISTINCT_METRICS[metric])
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias(metric))
        .selectExpr(f"inline(array_distinct({output_rows_sql}))", metric)
    )


def _grouping_rows_sql(
    dimensions: Sequence[str], grouping_sets: Sequence[GroupingSet]
) -> str:
    """Build SQL that expands the ``cell`` struct into an array of one row per grouping set."""

    def build_row_sql(grouping_set: GroupingSet) -> str:
        fields = (
            f"if({dim in grouping_set}, cell.{dim}, NULL) AS {dim}"
            for dim in dimensions
        )
        return f"struct({', '.join(fields)})"

    return f"array({', '.join(map(build_row_sql, grouping_sets))})"
