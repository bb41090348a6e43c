"""Exact product co-occurrence counts, even when one order contains most of the catalogue.

A self-join is quadratic in basket size, and MLlib's FP-growth needs each order as a single array.
These operators keep one row per product and order, and never generate pairs from a product's
largest orders. Those orders are only probed for candidate pairs generated from other orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import prepare_for_skew_join
from starmart.operators.numbering import number_rows
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir

# Baskets up to this size are cheap to self-join: each row matches at most this many others.
MAX_SMALL_BASKET_SIZE = 32

# Maximum number of large orders deferred per product; each costs one lookup per candidate pair.
_MAX_DEFERRED_ORDERS = 8

# Orders that must be self-joined are split across tasks in tiles of about _TILE_SIZE products.
_TILE_SIZE, _MAX_TILES = 128, 4096


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order, as ``basket``, ``product_key`` and ``basket_size``.

    ``basket`` is a numeric surrogate for the order ID, as integers join much faster than strings.
    ``items`` excludes single-product orders, which produce no pairs. They are still counted in
    ``order_count`` and in ``products``, which holds the number of ``orders`` per ``product_key``.
    """

    items: DataFrame
    products: DataFrame
    order_count: int

    @classmethod
    def of(cls, order_lines: DataFrame, scratch: ScratchDir) -> Baskets:
        """Build baskets from order lines and materialize them for reuse across passes."""
        order_products = scratch.materialize(
            order_lines.select("order_id", "product_key").distinct()
        )
        basket_sizes = scratch.materialize(
            order_products.groupBy("order_id")
            .agg(F.count("*").alias("basket_size"))
            .withColumn("basket", F.monotonically_increasing_id())
        )
        items = order_products.join(
            basket_sizes.filter("basket_size > 1"), "order_id"
        ).drop("order_id")
        return cls(
            items=scratch.materialize(items),
            products=order_products.groupBy("product_key").agg(
                F.count("*").alias("orders")
            ),
            order_count=basket_sizes.count(),
        )


def _tiled_join(
    items: DataFrame, other_df: DataFrame, spread_by: str = "product_key"
) -> DataFrame:
    """Join on basket, salting the join key to spread a large order's ``items`` across tasks.

    Rows of ``other_df`` are replicated only to non-empty tiles, so every copy has a match.
    """
    num_tiles_sql = f"int(least(ceil(basket_size / {_TILE_SIZE}), {_MAX_TILES}))"
    left = items.withColumn("tile", F.expr(f"pmod(hash({spread_by}), {num_tiles_sql})"))
    used_tiles = (
        left.filter(f"basket_size > {_TILE_SIZE}").select("basket", "tile").distinct()
    )
    right = (
        other_df.join(prepare_for_skew_join(used_tiles), "basket", "left")
        .filter(f"tile IS NOT NULL OR basket_size <= {_TILE_SIZE}")
        .fillna(0, ["tile"])
    )
    # An explicit count stops AQE from coalescing partitions that are small until the join fans out.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "tile"]
    return left.repartition(num_partitions, *join_keys).join(
        right.drop("basket_size"), join_keys
    )


def _with_deferred_orders(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return products in at least ``min_orders`` orders, with deferred large ones in ``aside``."""
    size_window = Window.partitionBy("product_key").orderBy(
        F.desc("basket_size"), "basket"
    )
    deferred_orders = (
        baskets.items.filter(F.col("basket_size") > MAX_SMALL_BASKET_SIZE)
        .withColumn("size_rank", F.row_number().over(size_window))
        .filter(F.col("size_rank") <= min(min_orders - 1, _MAX_DEFERRED_ORDERS))
        .groupBy("product_key")
        .agg(F.collect_list("basket").alias("aside"))
    )
    return (
        baskets.products.filter(F.col("orders") >= min_orders)
        .join(deferred_orders, "product_key", "left")
        .selectExpr("product_key", "orders", "coalesce(aside, array()) AS aside")
    )


def find_frequent_pairs(
    baskets: Baskets, min_orders: int, scratch: ScratchDir
) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` orders, with exact counts.

    Columns: ``product_a`` < ``product_b``, ``pair_orders``, ``orders_a`` and ``orders_b``.

    Uses the prefix filter from set-similarity joins (Chaudhuri et al., ICDE 2006). If each product
    defers fewer than ``min_orders`` of its largest orders, a frequent pair is still generated from
    its smallest shared order. Lookups in the deferred orders then complete its count.
    """
    products = scratch.materialize(_with_deferred_orders(baskets, min_orders))
    large_basket_items = baskets.items.filter(
        F.col("basket_size") > MAX_SMALL_BASKET_SIZE
    )
    prefix_items = (
        baskets.items.join(products, "product_key")
        .filter("NOT array_contains(aside, basket)")
        .select(baskets.items.columns)
    )
    candidates = (
        _tiled_join(
            prefix_items, prefix_items.withColumnRenamed("product_key", "product_b")
        )
        .filter("product_key < product_b")
        .groupBy(F.col("product_key").alias("product_a"), "product_b")
        .agg(F.count("*").alias("met"))
        .join(products.toDF("product_a", "orders_a", "aside_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "aside_b"), "product_b")
        .filter(f"met + greatest(size(aside_a), size(aside_b)) >= {min_orders}")
    )
    pair_columns = ["product_a", "product_b", "orders_a", "orders_b", "met"]
    return (
        candidates.withColumn(
            "basket", F.explode_outer(F.array_union("aside_a", "aside_b"))
        )
        .selectExpr(
            *pair_columns,
            "if(array_contains(aside_a, basket), product_b, product_a) AS product_key",
            "basket",
        )
        .join(large_basket_items, ["basket", "product_key"], "left")
        .groupBy(*pair_columns)
        .agg(F.expr("met + count(basket_size) AS pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int, scratch: ScratchDir
) -> DataFrame:
    """Return sorted itemsets of two or more ``products`` with at least ``min_orders`` ``orders``.

    As in Apriori, itemsets grow one product at a time, and only within their supporting baskets.
    """
    pairs = scratch.materialize(find_frequent_pairs(baskets, min_orders, scratch))
    itemsets = pairs.selectExpr(
        "array(product_a, product_b) AS products", "pair_orders AS orders"
    )
    paired_keys = itemsets.selectExpr("explode(products) AS product_key").distinct()
    items = scratch.materialize(
        baskets.items.filter("basket_size > 2").join(
            prepare_for_skew_join(paired_keys), "product_key"
        )
    )
    singletons = items.selectExpr(
        "basket", "basket_size", "array(product_key) AS products"
    )
    levels = [itemsets]
    supporting_baskets = _find_supporting_baskets(itemsets, singletons, items)
    while not (
        candidates := scratch.materialize(_generate_candidate_itemsets(itemsets, pairs))
    ).isEmpty():
        supporting_baskets = scratch.materialize(
            _find_supporting_baskets(candidates, supporting_baskets, items)
        )
        support_counts = supporting_baskets.groupBy("products").agg(
            F.count("*").alias("orders")
        )
        itemsets = scratch.materialize(
            support_counts.filter(F.col("orders") >= min_orders)
        )
        levels.append(itemsets)
    return union_all(levels)


def _generate_candidate_itemsets(
    frequent_itemsets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Extend each frequent itemset by one product so that it ends in a frequent pair.

    A candidate is kept only if removing either product of that pair leaves a frequent itemset.
    """
    prefix_sql = "slice(products, 1, size(products) - 1)"
    return (
        frequent_itemsets.join(
            pairs, F.element_at("products", -1) == F.col("product_a")
        )
        .selectExpr(
            "array_append(products, product_b) AS products",
            f"array_append({prefix_sql}, product_b) AS sibling",
        )
        .join(
            frequent_itemsets.selectExpr("products AS sibling"), "sibling", "left_semi"
        )
        .select("products")
    )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, items: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, given those containing all but its last product.

    The join order limits fan-out. Small baskets join to their own items first, as a popular product
    may be in many itemsets. Large baskets join to the itemsets first, as they have many items.
    """
    extensions = itemsets.selectExpr(
        "slice(products, 1, size(products) - 1) AS base",
        "element_at(products, -1) AS product_key",
        "products",
    )
    prefixes = prefix_baskets.withColumnRenamed("products", "base")
    items = items.drop("basket_size")
    is_small = F.col("basket_size") <= MAX_SMALL_BASKET_SIZE
    small_baskets = (
        prefixes.filter(is_small)
        .join(items, "basket")
        .join(extensions, ["base", "product_key"])
    )
    large_baskets = (
        prefixes.filter(~is_small)
        .join(extensions, "base")
        .join(items, ["basket", "product_key"])
    )
    return union_all([small_baskets, large_baskets]).select(
        "basket", "basket_size", "products"
    )


def count_neighbours(baskets: Baskets, scratch: ScratchDir) -> DataFrame:
    """Count the distinct other products that each ``product_key`` shares an order with.

    Orders are merged as bitsets in descending size tiers, and each tier adds only the bits missing
    from higher tiers. Products with the same orders in a tier and above form an equivalence class,
    which is processed once. Very large orders with the same products are therefore merged once,
    regardless of their size or of which small orders those products also appear in.
    """
    items = baskets.items.withColumn(
        "tier", F.expr(f"int(log({MAX_SMALL_BASKET_SIZE}, basket_size - 1))")
    )
    tiers = sorted(
        (tier for (tier,) in items.select("tier").distinct().collect()), reverse=True
    )
    products = _with_equivalence_classes(items, tiers, scratch)
    items = items.join(products, "product_key")
    basket_bitsets = scratch.materialize(
        items.groupBy(
            "tier", "basket", "basket_size", F.expr("shiftright(number, 6) AS word")
        ).agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
    )

    partial_counts = [products.selectExpr("product_key", "-1L AS others")]
    class_bitsets = {}
    for tier in tiers:
        class_column = f"class_{tier}"
        in_tier = F.col("tier") == tier
        orders = (
            items.filter(in_tier)
            .select(*class_bitsets, class_column, "basket", "basket_size")
            .distinct()
        )
        new_bits = (
            _tiled_join(orders, basket_bitsets.filter(in_tier), spread_by=class_column)
            .groupBy(*class_bitsets, class_column, "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        for higher_class, higher_bits in class_bitsets.items():
            new_bits = new_bits.join(
                higher_bits.withColumnRenamed("bits", "known"),
                [higher_class, "word"],
                "left",
            )
            new_bits = new_bits.withColumn(
                "bits", F.expr("bits & ~coalesce(known, 0)")
            ).drop("known")
        class_bitsets[class_column] = new_bits.select(class_column, "word", "bits")
        if tier != tiers[-1]:
            class_bitsets[class_column] = scratch.materialize(
                class_bitsets[class_column].filter("bits != 0")
            )
        counts = (
            class_bitsets[class_column]
            .groupBy(class_column)
            .agg(F.expr("sum(bit_count(bits)) AS others"))
        )
        partial_counts.append(
            products.join(prepare_for_skew_join(counts), class_column).select(
                "product_key", "others"
            )
        )
    return (
        union_all(partial_counts)
        .groupBy("product_key")
        .agg(F.sum("others").alias("neighbours"))
    )


def _with_equivalence_classes(
    items: DataFrame, tiers: list[int], scratch: ScratchDir
) -> DataFrame:
    """Assign each product a dense ``number`` and an equivalence class for each tier.

    The class is a 128-bit hash of the product's orders in that tier and above. Products are
    numbered by their largest order, so that large orders pack densely into bitset words.
    """

    def hash_orders(min_tier: int) -> Column:
        hashes = (
            f"bit_xor(if(tier >= {min_tier}, xxhash64({seed}, basket), 0))"
            for seed in (1, 2)
        )
        return F.expr(f"array({', '.join(hashes)}) AS class_{min_tier}")

    largest_basket = F.expr("max(struct(basket_size, basket)) AS largest")
    products = items.groupBy("product_key").agg(
        largest_basket, *map(hash_orders, tiers)
    )
    return number_rows(products, ["largest", "product_key"], "number", scratch).drop(
        "largest"
    )
