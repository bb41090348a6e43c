"""Point lookups of order lines by customer, product, place or order, without a full table scan.

A business key is first resolved in its dimension. The fact table is then filtered on the literal
value, so predicate pushdown can skip Parquet row groups using their dictionaries or Bloom filters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import DIM_CUSTOMER, DIM_GEOGRAPHY, DIM_PRODUCT, FACT_ORDER_LINES
from starmart.operators.unions import union_all
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Snapshot, Warehouse

_DIMENSIONS = {"customer": DIM_CUSTOMER, "product": DIM_PRODUCT, "place": DIM_GEOGRAPHY}

# Business key columns for each kind of lookup.
BUSINESS_KEYS = {kind: table.natural_key for kind, table in _DIMENSIONS.items()}
BUSINESS_KEYS["order"] = ("order_id",)


class Lookup(NamedTuple):
    """A lookup request: a ``kind`` from ``BUSINESS_KEYS`` and the values of its key columns."""

    kind: str
    key: tuple[str | None, ...]


def find_lines(
    spark: SparkSession, source: str, requests: Sequence[Lookup]
) -> DataFrame:
    """Return the fact rows matching each request, tagged with its zero-based ``request_no``.

    Strings must match exactly. Null or unknown keys return no rows.
    """
    snapshot = Warehouse.open(spark, source)
    request_nos_by_kind = defaultdict(lambda: defaultdict(list))
    for request_no, (kind, key) in enumerate(requests):
        if len(key) != len(BUSINESS_KEYS[kind]):
            raise ValueError(
                f"A {kind} is named by {' and '.join(BUSINESS_KEYS[kind])}"
            )
        request_nos_by_kind[kind][tuple(key)].append(request_no)

    fact_df = snapshot.read(FACT_ORDER_LINES)
    matched_dfs = [fact_df.limit(0).selectExpr("0 AS request_no", "*")]
    for kind, request_nos_by_key in request_nos_by_kind.items():
        join_key, resolved_keys = _resolve_business_keys(
            snapshot, kind, list(request_nos_by_key)
        )
        lookup_rows = [
            (request_no, value)
            for key, value in resolved_keys
            for request_no in request_nos_by_key.get(key, [])
        ]
        schema = f"request_no int, {join_key} {fact_df.schema[join_key].dataType.simpleString()}"
        candidates_df = fact_df.filter(
            F.col(join_key).isin(*{value for _, value in lookup_rows})
        )
        matched_dfs.append(
            candidates_df.join(create_small_df(spark, lookup_rows, schema), join_key)
        )
    return union_all(matched_dfs)


def _resolve_business_keys(
    snapshot: Snapshot, kind: str, keys: list[tuple]
) -> tuple[str, list[tuple]]:
    """Return the fact column to filter on and a list of (business key, column value) pairs."""
    if kind not in _DIMENSIONS:
        return BUSINESS_KEYS[kind][0], [
            (key, key[0]) for key in keys if key[0] is not None
        ]
    dimension = _DIMENSIONS[kind]
    dimension_df = snapshot.read(dimension).select(
        dimension.primary_key, *dimension.natural_key
    )
    for column, values in zip(dimension.natural_key, zip(*keys)):
        dimension_df = dimension_df.filter(F.col(column).isin(*set(values) - {None}))
    return dimension.primary_key, [
        (tuple(key), surrogate_key) for surrogate_key, *key in dimension_df.collect()
    ]
