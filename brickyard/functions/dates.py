"""Calendar expressions: month keys, month starts, seasons and day spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_key(date: Column | str) -> Column:
    """``yyyy-MM`` text of a date; null for a null date."""
    return F.date_format(date, "yyyy-MM")


def month_start(month: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month key, as a date; null for a key that is not a month."""
    return F.try_to_date(F.col(month) if isinstance(month, str) else month, "yyyy-MM")


def add_months_key(month: Column | str, n: Column | int) -> Column:
    """The ``yyyy-MM`` key ``n`` calendar months after ``month``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return month_key(F.add_months(month_start(month), n_col))


# Demand seasons by calendar month and their sales factors: March to May is
# the pre-monsoon renovation peak, October and November the festive peak,
# July and August the monsoon slowdown; every other month is regular.
SEASONS = [
    ("renovation", (3, 4, 5), 1.55),
    ("festive", (10, 11), 1.35),
    ("monsoon", (7, 8), 0.65),
]
REGULAR_SEASON = ("regular", 1.0)


def season(date: Column | str) -> Column:
    """Demand season name of a date's calendar month."""
    month = F.month(date)
    expr = None
    for name, months, _ in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(REGULAR_SEASON[0]))


def season_factor(date: Column | str) -> Column:
    """Seasonal demand factor of a date's calendar month."""
    month = F.month(date)
    expr = None
    for _, months, factor in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(REGULAR_SEASON[1]))


def day_spine(bounds: DataFrame, start_col: str = "start", end_col: str = "end",
              keep_start: bool = False) -> DataFrame:
    """One row per day from ``start`` to ``end`` of each bounds row.

    ``bounds`` is normally one aggregated row, so the generated days are bounded
    by the calendar, not by the size of the data.
    """
    days = F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("date")
    return bounds.select(F.col(start_col), days) if keep_start else bounds.select(days)


def month_spine(start_month: Column, end_month: Column) -> Column:
    """Array of month-start dates from ``start_month`` to ``end_month`` (``yyyy-MM`` keys), inclusive."""
    return F.sequence(month_start(start_month), month_start(end_month), F.expr("INTERVAL 1 MONTH"))
