"""PageRank over the product co-purchase graph, without materializing its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import prepare_for_skew_join
from starmart.operators.unions import union_all
from starmart.sources.scratch import ScratchDir

# Iterations within one plan reuse the two shuffles of the order lines. Scores are checkpointed
# between plans, so that losing an executor recomputes at most this many iterations.
_ITERATIONS_PER_CHECKPOINT = 5


def compute_centrality(
    items: DataFrame, iterations: int, damping: float, scratch: ScratchDir
) -> DataFrame:
    """Compute the PageRank ``score`` per ``product_key``, weighting edges by shared order count.

    ``items`` is ``Baskets.items``. Each order acts as a hyperedge (``pot``). A product sends its
    score divided by its weighted degree to each of its hyperedges, then receives their totals. A
    negatively weighted self-loop cancels its own contribution to those totals. Each iteration
    therefore takes two passes over the order lines, regardless of order size.
    """
    products = scratch.materialize(
        items.groupBy("product_key")
        .agg(F.expr("count(*) AS orders"), F.expr("sum(basket_size - 1) AS links"))
        .withColumn("pot", -1 - F.monotonically_increasing_id())
    )
    order_memberships = items.selectExpr("product_key", "basket AS pot", "1L AS draws")
    self_loops = products.selectExpr("product_key", "pot", "-orders AS draws", "links")
    memberships = union_all([order_memberships, self_loops])

    uniform_score = 1 / max(products.count(), 1)
    next_score = (1 - damping) * uniform_score + damping * F.expr(
        "sum(draws * content)"
    )
    scores = products.select(
        "product_key", "links", F.lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        contributions = prepare_for_skew_join(
            scores.selectExpr("product_key", "score / links AS payment")
        )
        messages = memberships.join(contributions, "product_key")
        hyperedge_totals = messages.groupBy("pot").agg(
            F.sum("payment").alias("content")
        )
        scores = (
            memberships.join(prepare_for_skew_join(hyperedge_totals), "pot")
            .groupBy("product_key")
            .agg(F.max("links").alias("links"), next_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = scratch.materialize(scores)
    return scores.select("product_key", "score")
