"""Product relationships based on shared identifiers and co-purchases.

The intermediate tables of these jobs can be nearly as large as the fact table, so each job deletes
them after writing its result to ``target``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.model import DIM_PRODUCT, FACT_ORDER_LINES
from starmart.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    count_neighbours,
)
from starmart.operators.centrality import compute_centrality
from starmart.operators.components import find_connected_components
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import prepare_for_skew_join
from starmart.operators.star import summarize
from starmart.sources.scratch import ScratchDir, save
from starmart.sources.warehouse import Warehouse


def _load_baskets(spark: SparkSession, source: str, scratch: ScratchDir) -> Baskets:
    return Baskets.of(Warehouse.open(spark, source).read(FACT_ORDER_LINES), scratch)


def _build_identifier_edges(products_df: DataFrame) -> DataFrame:
    """Build edges from each product to the minimum product key for its ID and for its name.

    This yields the same connected components as linking every matching pair, without generating
    all pairs.
    """
    identifiers_df = products_df.unpivot(
        "product_key", list(DIM_PRODUCT.natural_key), "kind", "value"
    )
    min_keys_df = identifiers_df.groupBy("kind", "value").agg(
        F.min("product_key").alias("lower"), F.count("*").alias("holders")
    )
    return (
        identifiers_df.join(
            prepare_for_skew_join(min_keys_df.filter("holders > 1")), ["kind", "value"]
        )
        .filter("product_key > lower")
        .selectExpr("product_key AS node", "lower")
    )


def product_identity_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group products into connected components by shared ID or name, and sum each group's sales."""
    warehouse = Warehouse.open(spark, source)
    products_df = warehouse.read(DIM_PRODUCT)
    with ScratchDir(spark) as scratch:
        components_df = find_connected_components(
            _build_identifier_edges(products_df), scratch
        ).toDF("product_key", "root")
        members_df = products_df.join(components_df, "product_key", "left").selectExpr(
            "product_key", "coalesce(root, product_key) AS group_key"
        )
        group_totals_df = (
            members_df.join(
                summarize(warehouse, ["product_key"], ["total_sales"]),
                "product_key",
                "left",
            )
            .groupBy("group_key")
            .agg(
                F.count("*").alias("group_size"),
                money("sum(total_sales)").alias("group_sales"),
            )
        )
        joined_df = members_df.join(prepare_for_skew_join(group_totals_df), "group_key")
        return save(joined_df.select("product_key", *group_totals_df.columns), target)


def product_pair_affinity(
    spark: SparkSession, source: str, target: str | None = None, min_orders: int = 3
) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least ``min_orders`` orders."""
    with ScratchDir(spark) as scratch:
        baskets = _load_baskets(spark, source, scratch)
        lift = f"double(pair_orders) * {baskets.order_count} / (double(orders_a) * orders_b)"
        pairs_df = find_frequent_pairs(baskets, min_orders, scratch)
        return save(pairs_df.withColumn("lift", F.expr(lift)), target)


def frequent_product_sets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_orders: int = 5,
    min_support: float = 0.0005,
) -> DataFrame:
    """Find frequent itemsets of any size that meet both ``min_orders`` and ``min_support``."""
    with ScratchDir(spark) as scratch:
        baskets = _load_baskets(spark, source, scratch)
        threshold = max(
            min_orders, math.ceil(Fraction(str(min_support)) * baskets.order_count)
        )
        itemsets_df = find_frequent_itemsets(baskets, threshold, scratch).selectExpr(
            "array_join(CAST(products AS array<string>), ',') AS product_keys",
            "size(products) AS set_size",
            "orders",
            f"try_divide(orders, {baskets.order_count}) AS support",
        )
        return save(itemsets_df, target)


def copurchase_rank(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's degree and centrality in the co-purchase graph."""
    with ScratchDir(spark) as scratch:
        baskets = _load_baskets(spark, source, scratch)
        degrees_df, centrality_df = run_concurrently(
            spark,
            [
                lambda: scratch.materialize(count_neighbours(baskets, scratch)),
                lambda: compute_centrality(
                    baskets.items, num_iterations, damping, scratch
                ),
            ],
        )
        return save(degrees_df.join(centrality_df, "product_key"), target)
