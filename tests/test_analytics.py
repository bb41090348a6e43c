"""Test approximations against exact results, and models against simple baselines on holdout data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.analytics import clusters, estimates, forecast, margins, suggestions
from starmart.model import FACT_ORDER_LINES, STAR_TABLES
from starmart.sources.scratch import ScratchDir
from starmart.sources.tables import create_small_df
from tests.comparing import connect_duckdb, sort_rows, collect_sorted_rows
from tests.rows import make_fact_row, read_rows, write_source

DATASETS = ["large", "awkward", "empty"]


@pytest.fixture(scope="module")
def sources(sources, tmp_path_factory) -> dict[str, str]:
    """Add a skewed copy of the large dataset where every third fact row repeats one 2015 row."""
    tables = {table: read_rows(sources["large"], table) for table in STAR_TABLES}
    fact_rows = tables[FACT_ORDER_LINES]
    template_row = next(
        row for row in fact_rows if row["order_date_key"] // 10000 == 2015
    )
    for row in fact_rows[::3]:
        row.update({name: template_row[name] for name in FACT_ORDER_LINES.attributes})
    return sources | {"skewed": write_source(tmp_path_factory.mktemp("skewed"), tables)}


def split_at_2017(source: str) -> tuple[list[dict], list[dict]]:
    lines = read_rows(source, FACT_ORDER_LINES)
    return (
        [row for row in lines if row["order_date_key"] < 20170101],
        [row for row in lines if row["order_date_key"] >= 20170101],
    )


def write_source_with_modified_later_lines(source: str, output_dir, **overrides) -> str:
    train_rows, holdout_rows = split_at_2017(source)
    tables = {table: read_rows(source, table) for table in STAR_TABLES}
    tables[FACT_ORDER_LINES] = [
        make_fact_row(0, **row | overrides) for row in holdout_rows
    ] + train_rows[::-1]
    return write_source(output_dir, tables)


@pytest.mark.parametrize("data", DATASETS)
def test_sketches_estimate_distinct_counts(spark, sources, data):
    exact = connect_duckdb(sources[data]).sql("""
        SELECT year, category, count(*), count(DISTINCT order_id), count(DISTINCT customer_key)
        FROM fact_order_lines JOIN dim_product USING (product_key)
        JOIN dim_date ON date_key = order_date_key
        GROUP BY CUBE (year, category) HAVING count(*) > 0
    """)
    estimated = collect_sorted_rows(
        estimates.approx_distinct_orders(spark, sources[data])
    )
    for actual, expected in zip(estimated, sort_rows(exact.fetchall()), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


@pytest.mark.parametrize("data", DATASETS)
def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, sources, data):
    exact = connect_duckdb(sources[data]).sql("""
        SELECT region, list(value ORDER BY value) FROM (
            SELECT region, sum(sales) AS value
            FROM fact_order_lines JOIN dim_geography USING (geography_key) GROUP BY region, order_id
        ) GROUP BY region
    """)
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, sources[data])
    )
    for actual, (region, values) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert actual[:2] == (region, len(values))
        for quantile, value in zip((0.5, 0.9, 0.99), actual[2:]):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.001) * len(values)
            assert bisect_right(values, value) >= (quantile - 0.001) * len(values)


@pytest.mark.parametrize("data", ["medium", "large"])
def test_loss_model_beats_per_discount_loss_rate_baseline(
    spark, sources, tmp_path, data
):
    train_rows, holdout_rows = split_at_2017(sources[data])
    labels_by_discount = defaultdict(list)
    for row in train_rows:
        labels_by_discount[row["discount"]].append(row["profit"] < 0)
    loss_rates = defaultdict(lambda: np.mean([row["profit"] < 0 for row in train_rows]))
    loss_rates.update(
        {discount: np.mean(labels) for discount, labels in labels_by_discount.items()}
    )
    baseline_brier = np.mean(
        [
            (loss_rates[row["discount"]] - (row["profit"] < 0)) ** 2
            for row in holdout_rows
        ]
    )

    scores = collect_sorted_rows(
        margins.loss_line_classifier(spark, sources[data], str(tmp_path))
    )
    expected_labels = sorted(
        (row["order_line_key"], row["profit"] < 0) for row in holdout_rows
    )
    assert [row[:2] for row in scores] == expected_labels
    model_brier = np.mean(
        [(probability - is_loss) ** 2 for _, is_loss, probability in scores]
    )
    assert model_brier < baseline_brier / 2
    evaluation = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/evaluation"))
    assert evaluation == [pytest.approx((model_brier, baseline_brier))]


def test_loss_scores_include_orphan_rows_and_have_no_target_leakage(
    spark, sources, tmp_path
):
    source = sources["awkward"]
    columns = ("order_line_key", "loss_probability")
    scores = collect_sorted_rows(margins.loss_line_classifier(spark, source), *columns)
    assert len(scores) == len(split_at_2017(source)[1])
    assert all(0 <= probability <= 1 for _, probability in scores)
    modified_source = write_source_with_modified_later_lines(
        source, tmp_path, profit=-123
    )
    assert (
        collect_sorted_rows(
            margins.loss_line_classifier(spark, modified_source), *columns
        )
        == scores
    )


def test_loss_scores_are_null_without_training_data(spark, tmp_path):
    source = write_source(
        tmp_path, {FACT_ORDER_LINES: [make_fact_row(1, order_date_key=20170101)]}
    )
    assert collect_sorted_rows(margins.loss_line_classifier(spark, source)) == [
        (1, False, None)
    ]


@pytest.mark.parametrize("data", [*DATASETS, "skewed"])
def test_forecast_covers_every_month_and_beats_seasonal_naive_baseline(
    spark, sources, data
):
    totals = connect_duckdb(sources[data]).sql("""
        SELECT (category, sub_category, month_num, year), sum(sales)
        FROM fact_order_lines JOIN dim_product USING (product_key)
        JOIN dim_date ON date_key = order_date_key GROUP BY ALL
    """)
    sales = Counter(dict(totals.fetchall()))
    months = sorted(
        {(*key[:2], n) for key in sales if key[3] < 2017 for n in range(1, 13)}
    )
    result = collect_sorted_rows(forecast.monthly_sales_forecast(spark, sources[data]))
    assert [row[:4] for row in result] == [
        (*month, sales[*month, 2017]) for month in months
    ]
    assert all(math.isfinite(row[4]) for row in result)
    if data in ("large", "skewed"):
        baseline_error = sum(
            abs(sales[*month, 2017] - sales[*month, 2016]) for month in months
        )
        assert sum(abs(float(row[3]) - row[4]) for row in result) < 0.8 * float(
            baseline_error
        )


def test_forecast_increases_with_recent_sales(spark):
    def forecast_january(*sales: int) -> float:
        rows = [
            ("A", "B", n, 2014 + year_offset, amount)
            for year_offset, amount in enumerate(sales)
            for n in range(1, 13)
        ]
        schema = "category string, sub_category string, month_num smallint, year int, total_sales int"
        with ScratchDir(spark) as scratch:
            forecast_df = forecast.forecast_year(
                create_small_df(spark, rows, schema), 2017, scratch
            )
            return forecast_df.filter("month_num = 1").first().forecast_sales

    assert (
        800
        < forecast_january(100, 200, 800)
        < forecast_january(100, 200, 900)
        < forecast_january(100, 200, 9000)
    )


def test_preference_clustering_includes_highest_volume_customer(spark):
    # Customer 2 has similar affinity for two products, so the purchase shared with customer 1
    # determines the cluster.
    purchases = [(1, 10, 10**7), (1, 20, 9 * 10**6), (2, 20, 2), (2, 30, 3)]
    products = [(key, 0.1, 1.0) for key in (10, 20, 30)]
    with ScratchDir(spark) as scratch:
        clusters_df = suggestions.cluster_by_preference(
            create_small_df(
                spark, purchases, "customer_key int, product_key int, lines bigint"
            ),
            create_small_df(
                spark, products, "product_key int, score double, stickiness double"
            ),
            scratch,
        )
        assert collect_sorted_rows(clusters_df, "customer_key", "taste") == [
            (1, 10),
            (2, 10),
        ]


def test_forecast_ignores_holdout_year_sales(spark, sources, tmp_path):
    modified_source = write_source_with_modified_later_lines(
        sources["awkward"], tmp_path, sales=5
    )
    before, after = (
        collect_sorted_rows(
            forecast.monthly_sales_forecast(spark, source).drop("actual_sales")
        )
        for source in (sources["awkward"], modified_source)
    )
    assert before == after


@pytest.mark.parametrize("data", ["medium", "large"])
def test_clusters_are_compact_and_deterministic(spark, sources, settings, data):
    result = collect_sorted_rows(clusters.customer_clusters(spark, sources[data]))
    exact = connect_duckdb(sources[data]).sql("""
        SELECT customer_key, count(DISTINCT order_id), avg(discount), avg(quantity)
        FROM fact_order_lines GROUP BY ALL ORDER BY ALL
    """)
    result_array = np.array(result)
    np.testing.assert_allclose(result_array[:, :4], exact.fetchall())

    labels = result_array[:, 4].astype(int) - 1
    features = np.column_stack([np.log(result_array[:, 1]), result_array[:, 2:4]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(clusters.customer_clusters(spark, sources[data])) == result
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_customers_share_a_cluster(spark, tmp_path, customers):
    fact_rows = [
        make_fact_row(key, customer_key=key, discount="0.1") for key in range(customers)
    ]
    result_df = clusters.customer_clusters(
        spark, write_source(tmp_path, {FACT_ORDER_LINES: fact_rows})
    )
    assert collect_sorted_rows(result_df) == [
        (key, 1, 0.1, 1.0, 1) for key in range(customers)
    ]


@pytest.mark.parametrize("data", [*DATASETS, "skewed"])
def test_suggestions_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sources, tmp_path, data
):
    train_rows, holdout_rows = split_at_2017(sources[data])
    purchase_history = defaultdict(set)
    for row in train_rows:
        purchase_history[row["customer_key"]].add(row["product_key"])
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    holdout_purchases = {
        (row["customer_key"], row["product_key"]) for row in holdout_rows
    }

    result = collect_sorted_rows(
        suggestions.customer_product_suggestions(spark, sources[data], str(tmp_path))
    )
    customer_suggestions = defaultdict(list)
    for customer, *suggestion in result:
        customer_suggestions[customer].append(suggestion)
    assert set(customer_suggestions) <= set(purchase_history)
    baseline_hits = 0
    for customer, products in purchase_history.items():
        baseline_keys = [
            product
            for product in popular_products[: len(products) + 5]
            if product not in products
        ][:5]
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in baseline_keys
        )
        ranks, suggested_keys, scores = (
            zip(*customer_suggestions[customer])
            if customer_suggestions[customer]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(baseline_keys) + 1))
        assert len(
            {key for key in suggested_keys if key in buyer_counts} - products
        ) == len(baseline_keys)
        assert list(scores) == sorted(scores, reverse=True)

    hits = sum(
        (customer, product) in holdout_purchases for customer, _, product, _ in result
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/evaluation")) == [
        (hits, baseline_hits)
    ]
    if data in ("large", "skewed"):
        assert hits > 1.5 * baseline_hits


def test_suggestions_ignore_holdout_purchases(spark, sources, tmp_path):
    modified_source = write_source_with_modified_later_lines(
        sources["small"], tmp_path, product_key=1
    )
    before, after = (
        collect_sorted_rows(suggestions.customer_product_suggestions(spark, source))
        for source in (sources["small"], modified_source)
    )
    assert before == after
