"""Date keys and calendar dimension attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL expression template for each calendar column. weekday() returns 0 for Monday.
_DAY_ATTRIBUTES = {
    "day_of_week": "smallint(weekday({day}) + 1)",
    "day_name": "date_format({day}, 'EEEE')",
    "day_of_month": "smallint(dayofmonth({day}))",
    "day_of_year": "smallint(dayofyear({day}))",
    "week_of_year": "smallint(weekofyear({day}))",
    "month_num": "smallint(month({day}))",
    "month_name": "date_format({day}, 'MMMM')",
    "quarter": "smallint(quarter({day}))",
    "year": "smallint(year({day}))",
    "is_weekend": "weekday({day}) >= 5",
}


def date_key(day: str) -> Column:
    """Convert a date column to an integer YYYYMMDD key."""
    return F.expr(f"year({day}) * 10000L + month({day}) * 100 + dayofmonth({day})")


def to_date_key(day: date) -> int:
    """Convert a Python date to a YYYYMMDD key for use in filters."""
    return day.year * 10000 + day.month * 100 + day.day


def day_attributes(day: str) -> dict[str, Column]:
    """Return the calendar dimension attributes for a date column, keyed by column name."""
    return {
        name: F.expr(template.format(day=day))
        for name, template in _DAY_ATTRIBUTES.items()
    }


def days_between(start: str, end: str) -> Column:
    """Return the number of days from ``start`` to ``end`` as a smallint, or null on overflow."""
    return F.expr(f"try_cast(datediff({end}, {start}) AS smallint)")
