"""Product recommendations based on the purchases of customers with similar preferences.

Customers are clustered by label propagation on the bipartite customer-product graph. A product's
score for a customer is the share of their cluster that bought it, or the share of all customers if
that is higher. Customers and products are never cross joined.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import to_date_key
from starmart.model import FACT_ORDER_LINES
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import prepare_for_skew_join
from starmart.operators.numbering import number_rows
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir, resolve_output_dir, save
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CUSTOMER_PRODUCT_KEYS = ["customer_key", "product_key"]

# Pseudo-count of average customers used to smooth a cluster's shares towards the overall shares.
_PRIOR_CUSTOMERS = 10

# Each order line contributes at most one vote, stored in millionths. Its weight decays smoothly
# with the customer's line count, halves at _LINES_AT_HALF_WEIGHT, and never reaches zero.
_VOTE, _LINES_AT_HALF_WEIGHT = 1_000_000, 100

# Generate ranks in blocks to avoid skew, spreading high-volume customers across many tasks.
_BLOCK_SIZE = 1024


def cluster_by_preference(
    purchases_df: DataFrame, products_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Assign each ``customer_key`` a cluster label, ``taste``, based on purchased products.

    Each customer is seeded with their highest-loyalty product, penalizing very popular products.
    Products then take the label with the most votes from their purchases, and customers are
    relabelled by a vote weighted by each product's label confidence. Votes are integers so that
    the sums are deterministic.
    """
    loyalty = "lines * stickiness * pow(1 - score, 4)"
    seed_labels_df = (
        purchases_df.join(products_df, "product_key")
        .groupBy("customer_key")
        .agg(
            F.expr(f"max(struct({loyalty}, product_key)).product_key AS taste"),
            F.expr(
                f"ceil({_VOTE} / (1 + sum(lines) / {_LINES_AT_HALF_WEIGHT})) AS weight"
            ),
        )
    )
    product_labels_df = (
        purchases_df.join(prepare_for_skew_join(seed_labels_df), "customer_key")
        .groupBy("product_key", "taste")
        .agg(F.expr("sum(lines * weight) AS votes"))
        .groupBy("product_key")
        .agg(
            F.expr("max(struct(votes, taste)).taste AS taste"),
            F.expr(
                f"ceil(1000 * (max(votes) / (sum(votes) + 2 * {_VOTE}))) AS clarity"
            ),
        )
    )
    return scratch.materialize(
        purchases_df.join(prepare_for_skew_join(product_labels_df), "product_key")
        .groupBy("customer_key", "taste")
        .agg(F.expr("sum(lines * clarity) AS votes"), F.count("*").alias("bought"))
        .groupBy("customer_key")
        .agg(
            F.expr("max(struct(votes, taste)).taste AS taste"),
            F.sum("bought").alias("bought"),
        )
    )


def _generate_ranks(
    customers_df: DataFrame, first_rank: str, last_rank: str
) -> DataFrame:
    """Generate one row per ``customer_key`` and ``rank`` from ``first_rank`` to ``last_rank``."""
    block_starts = (
        f"explode(sequence({first_rank}, {last_rank}, {_BLOCK_SIZE})) AS start"
    )
    ranks = f"explode(sequence(start, least(start + {_BLOCK_SIZE} - 1, {last_rank}))) AS rank"
    # An explicit partition count stops AQE from coalescing small partitions before the explode.
    num_partitions = int(
        customers_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = customers_df.selectExpr("*", block_starts).repartition(
        num_partitions, "customer_key", "start"
    )
    return blocks_df.selectExpr("customer_key", ranks)


def _top_unpurchased_products(
    candidates_df: DataFrame, purchases_df: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products per customer.

    Each task keeps only its local ``top_k`` per customer before the window shuffle.
    """
    rank_window = Window.partitionBy("customer_key").orderBy(
        F.desc("score"), "product_key"
    )
    return (
        candidates_df.groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
        .join(purchases_df, _CUSTOMER_PRODUCT_KEYS, "left_anti")
        .withColumn("suggestion_no", F.row_number().over(rank_window))
        .filter(F.col("suggestion_no") <= top_k)
        .select("customer_key", "suggestion_no", "product_key", "score")
    )


def _get_cluster_candidates(
    purchases_df: DataFrame, products_df: DataFrame, top_k: int, scratch: ScratchDir
) -> DataFrame:
    """Return the top-ranked products of each customer's cluster as candidates."""
    members_df = cluster_by_preference(purchases_df, products_df, scratch)
    cluster_sizes_df = members_df.groupBy("taste").agg(F.count("*").alias("members"))
    smoothed_share = (
        f"(count + {_PRIOR_CUSTOMERS} * score) / (members + {_PRIOR_CUSTOMERS})"
    )
    cluster_scores_df = (
        purchases_df.join(members_df, "customer_key")
        .groupBy("taste", "product_key")
        .count()
        .join(prepare_for_skew_join(cluster_sizes_df), "taste")
        .join(products_df, "product_key")
        .selectExpr("taste", "product_key", f"{smoothed_share} AS score")
    )
    # Global row numbering gives each cluster a contiguous rank range without one task per cluster.
    ranked_df = number_rows(
        cluster_scores_df, ["taste", F.desc("score"), "product_key"], "rank", scratch
    )
    rank_ranges_df = ranked_df.groupBy("taste").agg(
        F.min("rank").alias("head"), F.max("rank").alias("tail")
    )
    last_rank = f"least(head + bought + {top_k} - 1, tail)"
    return _generate_ranks(
        members_df.join(prepare_for_skew_join(rank_ranges_df), "taste"),
        "head",
        last_rank,
    ).join(ranked_df, "rank")


def suggest(
    lines: DataFrame, top_k: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's ``top_k`` unpurchased products by cluster and by popularity alone.

    For a customer with n purchased products, the best unpurchased ones are within the first
    n + ``top_k`` ranks. Truncating there is exact, and the work scales only with the purchases.
    """
    purchases_df = scratch.materialize(
        lines.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(F.count("*").alias("lines"))
    )
    customers_df = purchases_df.groupBy("customer_key").agg(
        F.count("*").alias("bought")
    )
    popularity_df = purchases_df.groupBy("product_key").agg(
        F.expr(f"try_divide(count(*), {customers_df.count()}) AS score"),
        F.expr("1 + count_if(lines > 1) / (count(*) + 2) AS stickiness"),
    )
    products_df = number_rows(
        popularity_df, [F.desc("score"), "product_key"], "rank", scratch
    )
    popular_candidates_df = _generate_ranks(
        customers_df, "1L", f"bought + {top_k}"
    ).join(products_df, "rank")
    baseline_df, cluster_candidates_df = run_concurrently(
        lines.sparkSession,
        [
            lambda: scratch.materialize(
                _top_unpurchased_products(popular_candidates_df, purchases_df, top_k)
            ),
            lambda: _get_cluster_candidates(purchases_df, products_df, top_k, scratch),
        ],
    )
    return (
        _top_unpurchased_products(
            union_all([baseline_df, cluster_candidates_df]), purchases_df, top_k
        ),
        baseline_df,
    )


def customer_product_suggestions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2017, 1, 1),
    top_k: int = 5,
) -> DataFrame:
    """Suggest products to every customer based on order lines placed before ``cutoff``.

    Writes ``suggestions`` and ``evaluation`` under ``target``. The evaluation counts suggestions
    ordered on or after ``cutoff``, for both the model and the popularity baseline.
    """
    fact_df = Warehouse.open(spark, source).read(FACT_ORDER_LINES)
    output_dir = resolve_output_dir(spark, target)
    is_before_cutoff = F.col("order_date_key") < to_date_key(cutoff)
    with ScratchDir(spark) as scratch:
        suggestions_df, baseline_df = suggest(
            fact_df.filter(is_before_cutoff), top_k, scratch
        )
        suggestions_df = save(suggestions_df, f"{output_dir}/suggestions")
        suggestions_by_method = {"model": suggestions_df, "baseline": baseline_df}
        hits_df = (
            union_all(
                df.withColumn(name, F.lit(True))
                for name, df in suggestions_by_method.items()
            )
            .join(
                fact_df.filter(~is_before_cutoff)
                .select(_CUSTOMER_PRODUCT_KEYS)
                .distinct(),
                _CUSTOMER_PRODUCT_KEYS,
            )
            .selectExpr(
                "count(model) AS model_hits", "count(baseline) AS baseline_hits"
            )
        )
        log.info("Suggestions: %s", save(hits_df, f"{output_dir}/evaluation").first())
    return suggestions_df
