"""Business metric definitions shared by reports, SQL queries and natural-language queries."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places; null if ``denominator`` is zero.

    Decimal division rounds its result, and double rounding can be off by one in the last digit.
    Subtracting the remainder first makes the division exact to three decimal places.
    """
    scaled = f"CAST({numerator} AS decimal(26,4)) * 100000"
    divisor = f"nullif(CAST({denominator} AS decimal(26,4)), 0)"
    thousandths = (
        f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS decimal(32,0))"
    )
    return f"CAST({thousandths} * 0.001 AS decimal(20,2))"


def mean_sql(total: str, count: str) -> str:
    """Build SQL for a mean of integers, rounded once to four places; null if ``count`` is zero."""
    scaled = f"CAST({total} AS decimal(26,0)) * 100000"
    return f"CAST(({scaled} div nullif({count}, 0)) * 0.00001 AS decimal(22,4))"


# Aggregate expressions over order lines. They also work on pre-aggregated rows, because the
# ``lines`` column holds the number of order lines each row represents.
METRICS = {
    "lines": "coalesce(sum(lines), 0)",
    "loss_lines": "coalesce(sum(loss_lines), 0)",
    "orders": "count(DISTINCT order_id)",
    "customers": "count(DISTINCT customer_key)",
    "units": "sum(quantity)",
    "total_sales": "CAST(sum(sales) AS decimal(22,4))",
    "total_profit": "CAST(sum(profit) AS decimal(22,4))",
    "avg_discount_pct": percent_sql("sum(discount)", "sum(lines)"),
    "profit_margin_pct": percent_sql("sum(profit)", "sum(sales)"),
    "avg_days_to_ship": mean_sql("sum(days_to_ship)", "sum(lines)"),
}

# Non-additive distinct counts, mapped to the column each one counts, followed by the additive
# order line columns.
DISTINCT_METRICS = {"orders": "order_id", "customers": "customer_key"}
ADDITIVE_COLUMNS = (
    "lines loss_lines quantity sales profit discount days_to_ship".split()
)


def required_columns(names: Iterable[str]) -> list[str]:
    """Return the order line columns the named metrics depend on, always including ``lines``."""
    tokens = {"lines", *re.findall(r"\w+", " ".join(METRICS[name] for name in names))}
    return [
        name
        for name in (*ADDITIVE_COLUMNS, *DISTINCT_METRICS.values())
        if name in tokens
    ]


def metrics(*names: str) -> list[Column]:
    """Return the named metrics as columns for ``agg``."""
    return [F.expr(f"{METRICS[name]} AS {name}") for name in names]


def money(amount: str) -> Column:
    """Cast a SQL expression to the decimal type for monetary totals, replacing null with 0."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS decimal(22,4))")
