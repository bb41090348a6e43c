"""Sales restatement after a load: overwritten attributes, corrected lines and new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.metrics import money
from starmart.model import FACT_ORDER_LINES
from starmart.operators.star import read_order_lines, with_attributes
from starmart.operators.unions import union_all
from starmart.sources.scratch import save
from starmart.sources.warehouse import Snapshot

_ATTRIBUTES = ("region", "category")


def restate_sales(
    before: Snapshot, after: Snapshot, target: str | None = None
) -> DataFrame:
    """Write a ``sales_before`` to ``sales_after`` bridge by order year, region and category.

    ``reclassified`` is the change from applying the new attributes to existing lines, ``corrected``
    is the further change from updates to those lines, and ``added`` is the sales of new lines. New
    lines get higher surrogate keys than all existing ones, so the fact snapshots need no join.
    Attributes are joined before aggregating, because pre-aggregating by product and location would
    barely reduce the row count.
    """
    key = F.col(FACT_ORDER_LINES.primary_key)
    old_lines = read_order_lines(before)
    (max_key,) = old_lines.agg(F.max(key)).first()
    is_added = F.lit(True) if max_key is None else key > max_key

    def select_amounts(
        lines: DataFrame, snapshot: Snapshot, *amount_exprs: str
    ) -> DataFrame:
        enriched = with_attributes(
            lines, snapshot, _ATTRIBUTES, how="left", measure=True
        )
        return enriched.selectExpr("order_year", *_ATTRIBUTES, *amount_exprs)

    contributions = [
        select_amounts(
            old_lines, before, "sales AS sales_before", "-sales AS reclassified"
        ),
        select_amounts(
            old_lines, after, "sales AS reclassified", "-sales AS corrected"
        ),
        select_amounts(
            read_order_lines(after).withColumn("is_added", is_added),
            after,
            "if(is_added, NULL, sales) AS corrected",
            "if(is_added, sales, NULL) AS added",
            "sales AS sales_after",
        ),
    ]
    amount_cols = ("sales_before", "reclassified", "corrected", "added", "sales_after")
    totals = (money(f"sum({name})").alias(name) for name in amount_cols)
    return save(
        union_all(contributions).groupBy("order_year", *_ATTRIBUTES).agg(*totals),
        target,
    )
