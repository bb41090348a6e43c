"""Refresh the whole warehouse from the order and recommendation feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.lookup import apply_key_lookups
from starmart.plans.load import LoadTransaction
from starmart.plans.orders import (
    OrderLoadReport,
    build_key_lookups,
    merge_dimensions,
    merge_fact,
    validate_feed,
    with_dimension_keys,
)
from starmart.plans.recommendations import RecommendationLoadReport, merge_documents
from starmart.sources.warehouse import Warehouse


def refresh(
    feed: DataFrame, documents: DataFrame, warehouse: Warehouse
) -> tuple[OrderLoadReport, RecommendationLoadReport]:
    """Load orders and recommendation documents, then publish all seven tables atomically.

    Dimensions are merged first because documents may reference products that these orders add.
    """
    with LoadTransaction(warehouse) as load:
        lines = validate_feed(load, feed)
        merged_dimensions = merge_dimensions(load, lines.valid, lines.valid_count)
        lookups = build_key_lookups(load, lines.valid, merged_dimensions)
        keyed_df = with_dimension_keys(lines.valid, load.draft, deferred=lookups)
        keyed_df = apply_key_lookups(keyed_df, lookups)
        _, recommendation_report = load.together(
            partial(merge_fact, load, keyed_df, lines.row_ids),
            partial(merge_documents, load, documents),
        )
        load.publish()
        return OrderLoadReport.of(load, lines), recommendation_report
