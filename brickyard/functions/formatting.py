"""Display formatting for dashboard cells and chart labels.

All of these are built-in Spark expressions, so formatting stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(x: Column, digits: int) -> Column:
    """Exact decimal text with ``digits`` decimals and no grouping, e.g. ``23.5``."""
    return x.cast(f"decimal(38,{digits})").cast("string")


def thousands(x: Column | str) -> Column:
    """``#,##0``: whole number, half away from zero, commas between groups of three."""
    col = F.col(x) if isinstance(x, str) else x
    return F.format_number(F.round(col, 0), 0)


def one_decimal(x: Column | str) -> Column:
    """``0.0``: one decimal digit, half away from zero, no grouping."""
    col = F.col(x) if isinstance(x, str) else x
    return _plain(F.round(col.cast("decimal(38,10)"), 1), 1)


def percent(ratio: Column | str) -> Column:
    """``0.0%``: a 0-1 ratio times 100, half away from zero to one decimal, then ``%``."""
    col = F.col(ratio) if isinstance(ratio, str) else ratio
    scaled = F.round((col * 100).cast("decimal(38,10)"), 1)
    return F.concat(_plain(scaled, 1), F.lit("%"))


def plain_integer(x: Column | str) -> Column:
    """``0``: integer with no separators."""
    col = F.col(x) if isinstance(x, str) else x
    return F.round(col, 0).cast("bigint").cast("string")


def lakh_label(x: Column | str) -> Column:
    """Amount in hundred-thousands with one decimal and suffix ``L`` (2,345,678 → ``23.5L``).

    The division is exact in decimals and rounds half away from zero.
    """
    col = F.col(x) if isinstance(x, str) else x
    lakhs = F.round(col.cast("decimal(38,2)") / F.lit(100000), 1)
    return F.concat(_plain(lakhs, 1), F.lit("L"))


def format_id(prefix: str, n: Column | str, width: int) -> Column:
    """``prefix`` and ``n`` zero-padded to ``width`` digits, wider when ``n`` needs it."""
    col = F.col(n) if isinstance(n, str) else n
    return F.format_string(f"{prefix}%0{width}d", col.cast("bigint"))


FORMATTERS = {
    "#,##0": thousands,
    "0.0": one_decimal,
    "0.0%": percent,
    "0": plain_integer,
}


def display(x: Column | str, fmt: str) -> Column:
    """Format a value with one of the dashboard number formats; null stays empty text."""
    col = F.col(x) if isinstance(x, str) else x
    return F.coalesce(FORMATTERS[fmt](col), F.lit(""))
