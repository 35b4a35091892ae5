"""Smoothing, trend fitting and forecasting of monthly revenue series.

A series is one row per month that has sales (months without sales are
absent, not zero) and the position in month order is the time axis. Every
function takes optional ``by`` keys: with none it handles the single
company-wide series; with keys it fits every category's, city's or product's
series in one distributed job, one window partition per series. Series are
aggregated to one row per month before any window runs, so a window never
sees sales lines.

The least-squares line is computed from exact integer sums (n, Σx, Σy, Σx²,
Σxy), so slope and intercept are each one correctly rounded division and do
not depend on partitioning or summation order. Forecasts are not taken from
the rounded slope and intercept but from the sums themselves: each is one
fraction of whole numbers, rounded once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import add_months_key, month_start

_EXACT = "decimal(38,0)"


def _order_window(by: Sequence[str], order: str):
    return Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)


def _whole_window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def period_index(series: DataFrame, by: Sequence[str] = (), order: str = "month") -> DataFrame:
    """Add ``x``, the zero-based position of each row in month order within its series."""
    return series.withColumn("x", (F.row_number().over(_order_window(by, order)) - 1).cast("bigint"))


def moving_average(series: DataFrame, by: Sequence[str] = (), value: str = "revenue",
                   order: str = "month", periods: int = 3, name: str = "moving_avg_3m") -> DataFrame:
    """Add the trailing mean of ``periods`` rows; null until that many rows exist.

    Absent months are skipped, so the rows averaged need not be consecutive months.
    """
    frame = _order_window(by, order).rowsBetween(-(periods - 1), Window.currentRow)
    return series.withColumn(
        name, F.when(F.count(F.lit(1)).over(frame) == periods, F.avg(value).over(frame)).cast("double"))


def _fit_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> tuple[Column, Column]:
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy).cast("double") / den.cast("double"))
    intercept = F.when(den != 0, (sy * sxx - sx * sxy).cast("double") / den.cast("double"))
    return slope, intercept


def _sum_terms(value: str) -> dict[str, Column]:
    x = F.col("x").cast(_EXACT)
    y = F.col(value).cast(_EXACT)
    return {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}


def half_even(numerator: Column, denominator: Column) -> Column:
    """The fraction of two whole decimals, ``denominator`` above 0, rounded half to even; null for a zero denominator.

    The remainder is taken off first, so the division leaves none and
    nothing is rounded before the one intended rounding.
    """
    bottom = F.nullif(denominator, F.lit(0).cast(_EXACT))
    rest = F.pmod(numerator, bottom)
    whole = ((numerator - rest) / bottom).cast(_EXACT)
    up = (rest * 2 > bottom) | ((rest * 2 == bottom) & (whole % 2 != 0))
    return (whole + F.when(up, 1).otherwise(0)).cast("bigint")


def _line_at(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column, position: Column) -> Column:
    """The fitted line's value at ``position``, rounded half to even; null for one point."""
    return half_even((sy * sxx - sx * sxy) + (n * sxy - sx * sy) * position.cast(_EXACT), n * sxx - sx * sx)


def trend_sums(series: DataFrame, by: Sequence[str] = (), value: str = "revenue", order: str = "month") -> DataFrame:
    """The exact sums of each series that fix its least-squares line: ``n``, ``sx``, ``sy``, ``sxx``, ``sxy``.

    One row per series, with ``last_month``; rows without a month are left out, and no series gives no row.
    """
    indexed = period_index(series.where(F.col(order).isNotNull()), by, order)
    sums = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).cast(_EXACT).alias("n"),
        *[F.sum(expr).cast(_EXACT).alias(name) for name, expr in _sum_terms(value).items()],
        F.max(order).alias("last_month"))
    # A keyless aggregate of an empty series still yields one row; drop it.
    return sums.where(F.col("n") > 0)


_SUMS = ("n", "sx", "sy", "sxx", "sxy")


def linear_trend_fit(series: DataFrame, by: Sequence[str] = (), value: str = "revenue",
                     order: str = "month") -> DataFrame:
    """Least-squares line ``value = intercept + slope × x`` per series.

    One row per series: ``slope``, ``intercept`` (null for one point), ``n``
    and ``last_month``. No series gives no row.
    """
    sums = trend_sums(series, by, value, order)
    slope, intercept = _fit_from_sums(*(F.col(c) for c in _SUMS))
    return sums.select(*by, slope.alias("slope"), intercept.alias("intercept"),
                       F.col("n").cast("bigint").alias("n"), "last_month")


def trend_with_ma(series: DataFrame, by: Sequence[str] = (), value: str = "revenue",
                  order: str = "month") -> DataFrame:
    """The series with ``month_dt``, its moving average and the fitted trend value per row.

    The fit's sums are window aggregates over each whole series, so no join
    back to the fitted coefficients is needed. ``trend_line`` is unrounded
    and null for a one-point series.
    """
    indexed = period_index(series.where(F.col(order).isNotNull()), by, order)
    smoothed = moving_average(indexed, by, value, order)
    whole = _whole_window(by)
    terms = _sum_terms(value)
    n = F.count(F.lit(1)).over(whole).cast(_EXACT)
    sums = [F.sum(expr).over(whole) for expr in terms.values()]
    slope, intercept = _fit_from_sums(n, *sums)
    return smoothed.select(
        *by, order, value, month_start(order).alias("month_dt"), "moving_avg_3m",
        (intercept + slope * F.col("x").cast("double")).alias("trend_line"))


def forecast_next(series: DataFrame, by: Sequence[str] = (), value: str = "revenue", order: str = "month",
                  horizon: int = 3) -> DataFrame:
    """Extend each series' least-squares line over the ``horizon`` calendar months after its last month.

    ``forecast_revenue`` is the line's value at position n − 1 + h for
    h = 1 … horizon, rounded half to even from the exact fraction and not
    floored at zero; null for a one-point series.
    """
    steps = trend_sums(series, by, value, order).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        *by,
        add_months_key(F.col("last_month"), F.col("h")).alias("month"),
        _line_at(*(F.col(c) for c in _SUMS), F.col("n") - 1 + F.col("h")).alias("forecast_revenue"))


def forecast_backtest(series: DataFrame, by: Sequence[str] = (), value: str = "revenue",
                      order: str = "month", horizon: int = 3) -> DataFrame:
    """Held-out accuracy of the trend forecast: fit without the last ``horizon`` months, forecast them.

    One row per held-out month of each series: ``month``, the actual
    ``revenue``, ``forecast_revenue`` from the line fitted to the earlier
    months (rounded half to even, null when fewer than two months remain
    for the fit) and ``error = revenue − forecast_revenue``. The training
    sums are conditional window aggregates over each series, so the
    held-out rows never join back to a fitted table.
    """
    indexed = period_index(series.where(F.col(order).isNotNull()), by, order)
    whole = _whole_window(by)
    with_n = indexed.withColumn("_length", F.count(F.lit(1)).over(whole))
    train = F.col("x") < F.col("_length") - horizon
    x = F.col("x").cast(_EXACT)
    y = F.col(value).cast(_EXACT)
    n = F.count(F.when(train, F.lit(1))).over(whole).cast(_EXACT)
    sums = [F.coalesce(F.sum(F.when(train, term)).over(whole), F.lit(0).cast(_EXACT))
            for term in (x, y, x * x, x * y)]
    fitted = with_n.select(*by, order, value, "x", "_length", *[c.cast(_EXACT).alias(f"_{name}")
                                                          for name, c in zip(_SUMS, (n, *sums))])
    forecast = _line_at(*(F.col(f"_{name}") for name in _SUMS), F.col("x"))
    return (fitted.where(F.col("x") >= F.col("_length") - horizon)
            .select(*by, order, value, forecast.alias("forecast_revenue"))
            .withColumn("error", F.col(value) - F.col("forecast_revenue")))


def actual_and_forecast(trend: DataFrame, forecast: DataFrame) -> DataFrame:
    """Monthly actuals followed by the labelled forecast rows, one row per month."""
    actual = trend.select("month", F.lit("actual").alias("kind"), "revenue", "moving_avg_3m")
    ahead = forecast.select("month", F.lit("forecast").alias("kind"),
                            F.col("forecast_revenue").alias("revenue"),
                            F.lit(None).cast("double").alias("moving_avg_3m"))
    return actual.unionByName(ahead).orderBy("month")
