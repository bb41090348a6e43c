"""Test the distributed operators against brute-force implementations in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from starmart.functions.metrics import METRICS, metrics
from starmart.operators import baskets
from starmart.operators.components import find_connected_components
from starmart.operators.dedup import (
    arrival_position,
    deduplicate_within_batch,
    deduplicate_keep_first_in_latest_batch,
    deduplicate_keep_last,
)
from starmart.operators.grouping import cube, rollup
from starmart.operators.numbering import number_rows
from starmart.operators.star import read_order_lines, with_attributes
from starmart.sources.scratch import ScratchDir
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.rows import JANUARY, MARCH


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


def test_deduplication_keeps_one_deterministic_row_per_key(spark, like_a_cluster):
    rng = random.Random(5)
    positions = [-(2**63), 2**63 - 1, *range(-200, 200)]
    rows = [
        (rng.randrange(30), rng.choice([JANUARY, MARCH]), n, str(n % 3))
        for n in positions
    ]
    df = create_small_df(spark, rows, "key int, day date, line_no bigint, value string")
    df = df.select("*", arrival_position("day", "NULL", "line_no"))

    def get_expected_rows(sort_key) -> list[tuple]:
        return sorted({row[0]: row[3] for row in sorted(rows, key=sort_key)}.items())

    last_df = deduplicate_keep_last(df, ["key"], ["value"])
    assert collect_sorted_rows(last_df, "key", "value") == get_expected_rows(
        lambda row: (row[1], row[2])
    )
    for input_df in (df, deduplicate_within_batch(df, ["key", "value"])):
        first_df = deduplicate_keep_first_in_latest_batch(input_df, ["key"], ["value"])
        assert collect_sorted_rows(first_df, "key", "value") == get_expected_rows(
            lambda row: (row[1], -row[2])
        )


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, scratch, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        (key, Decimal(rng.choice([0, 0, rng.randint(-99, 99)])) / 8)
        for key in range(3000)
    ]
    df = create_small_df(spark, rows, "key bigint, amount decimal(22,4)")
    numbered_df = number_rows(
        df, [F.desc("amount"), "key"], "n", scratch, {"total": "amount"}
    )

    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = accumulate(amount for _, amount in rows)
    assert collect_sorted_rows(numbered_df, "n", "key", "total") == [
        (n, key, total)
        for n, ((key, _), total) in enumerate(zip(rows, totals), start=1)
    ]


def test_cube_and_rollup_match_spark_builtins(spark, sources):
    star = Warehouse.open(spark, sources["awkward"])
    group_cols = ["region", "city", "year"]
    lines_df = with_attributes(read_order_lines(star), star, group_cols)
    metric_names = list(METRICS)
    assert collect_sorted_rows(
        cube(lines_df, group_cols, metric_names)
    ) == collect_sorted_rows(lines_df.cube(group_cols).agg(*metrics(*metric_names)))
    rollup_df = rollup(lines_df, group_cols, metric_names).drop("depth")
    assert collect_sorted_rows(rollup_df) == collect_sorted_rows(
        lines_df.rollup(group_cols).agg(*metrics(*metric_names))
    )


def test_connected_components_label_long_chains_and_hubs_with_min_node(spark, scratch):
    rng = random.Random(2)
    ascending = list(range(1000))
    shuffled = rng.sample(range(-2000, -1000), 1000)
    spokes = list(range(5000, 5500))
    edges = [*zip(ascending, ascending[1:]), *zip(shuffled, shuffled[1:])]
    edges += [(spokes[-1], spoke) for spoke in spokes[:-1]]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, lower long"
    )
    assert collect_sorted_rows(find_connected_components(edges_df, scratch)) == sorted(
        (node, min(component))
        for component in (ascending, shuffled, spokes)
        for node in sorted(component)[1:]
    )


def create_baskets(
    spark, orders: list[set[int]], scratch: ScratchDir
) -> baskets.Baskets:
    lines = [
        (f"O-{order_no}", key) for order_no, order in enumerate(orders) for key in order
    ]
    df = create_small_df(
        spark, lines + lines[::7], "order_id string, product_key bigint"
    )
    return baskets.Baskets.of(df, scratch)


def generate_mixed_size_orders() -> list[set[int]]:
    """Generate many small orders and overlapping large ones, with size ties and edge-case keys."""
    rng = random.Random(3)
    keys = [*range(-70, 330), 2**62, -(2**63)]
    sizes = [1, 2, 3, 5] * 60 + [33, 40, 40, 40, 150, 150, 300, 300] + [60] * 8
    return [set(rng.sample(keys if size > 5 else keys[::9], size)) for size in sizes]


@pytest.mark.parametrize("min_orders", [1, 3, 10])
def test_frequent_pairs_are_exact_with_large_orders(spark, scratch, min_orders):
    orders = generate_mixed_size_orders()
    item_counts = Counter(key for order in orders for key in order)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    result_df = baskets.find_frequent_pairs(
        create_baskets(spark, orders, scratch), min_orders, scratch
    )
    assert collect_sorted_rows(result_df) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_orders
    )


def test_neighbour_counts_are_exact_with_large_orders(spark, scratch):
    orders = generate_mixed_size_orders()
    adjacency = {}
    for order in orders:
        for key in order:
            adjacency.setdefault(key, set()).update(order - {key})
    result_df = baskets.count_neighbours(
        create_baskets(spark, orders, scratch), scratch
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, len(neighbours)) for key, neighbours in adjacency.items() if neighbours
    )


def test_frequent_itemsets_have_no_size_limit(spark, scratch):
    rng = random.Random(4)
    orders = [set(rng.sample(range(10), rng.randint(1, 5))) for _ in range(40)]
    orders += [set(range(2, 8))] * 2 + [set(range(200))]
    support_counts = {
        itemset: sum(order.issuperset(itemset) for order in orders)
        for size in range(2, 11)
        for itemset in combinations(range(10), size)
    }
    result_df = baskets.find_frequent_itemsets(
        create_baskets(spark, orders, scratch), 3, scratch
    )
    assert collect_sorted_rows(result_df) == sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= 3
    )


def test_full_catalogue_order_is_not_exploded_into_pairs(spark, scratch):
    """Exploding an order of 200,000 products would produce twenty billion pairs."""
    large_order_df = spark.range(200_000).selectExpr(
        "'giant' AS order_id", "id AS product_key"
    )
    small_orders_df = spark.range(4000).selectExpr("string(id div 2)", "id % 2000")
    orders = baskets.Baskets.of(large_order_df.union(small_orders_df), scratch)
    assert baskets.find_frequent_pairs(orders, 3, scratch).count() == 1000
    counts_df = baskets.count_neighbours(orders, scratch).groupBy("neighbours").count()
    assert collect_sorted_rows(counts_df) == [(199_999, 200_000)]


def test_large_orders_with_sparse_keys_are_linked_only_by_shared_products(
    spark, scratch
):
    """Each key maps to a different bitset word, and only product -1 is in both orders."""
    disjoint_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS order_id", "id * 64 AS product_key"
    )
    shared_df = spark.range(2).selectExpr("string(id)", "-1L")
    orders = baskets.Baskets.of(disjoint_df.union(shared_df), scratch)
    counts_df = baskets.count_neighbours(orders, scratch).groupBy("neighbours").count()
    assert collect_sorted_rows(counts_df) == [(150_000, 300_000), (300_000, 1)]


def test_large_orders_sharing_sparse_keys_are_merged_once(spark, scratch):
    """Two orders share 100,000 products, each of which is also in a separate small order."""
    keys_df = spark.range(100_000).selectExpr("id * 1000 AS product_key")
    large_orders_df = keys_df.selectExpr(
        "explode(array('first', 'second')) AS order_id", "product_key"
    )
    small_orders_df = keys_df.selectExpr(
        "string(product_key)", "explode(array(product_key, product_key + 1))"
    )
    first_only_df = spark.range(1).selectExpr("'first'", "-1L")
    orders = baskets.Baskets.of(
        large_orders_df.union(small_orders_df).union(first_only_df), scratch
    )
    counts_df = baskets.count_neighbours(orders, scratch).groupBy("neighbours").count()
    assert collect_sorted_rows(counts_df) == [
        (1, 100_000),
        (100_000, 1),
        (100_001, 100_000),
    ]
