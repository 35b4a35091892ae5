"""Moving average, trend fit and forecast against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from brickyard.operators import forecast, quality, reports
from tests.fixtures import frames


def _series(spark):
    raw, _, _ = frames(spark)
    return reports.monthly_revenue_trend(quality.sales_clean(raw))


def test_moving_average_matches_pandas_rolling(spark):
    got = [r.moving_avg_3m for r in forecast.moving_average(_series(spark)).orderBy("month").collect()]
    expected = pd.Series([245, 45, 343, 110]).rolling(3).mean().tolist()
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx(expected[2:])
    assert got[2:] == [211.0, 166.0]


def test_fit_and_forecast_match_numpy_polyfit(spark):
    fit = forecast.linear_trend_fit(_series(spark)).first()
    slope, intercept = np.polyfit(np.arange(4), [245, 45, 343, 110], 1)
    assert fit.slope == pytest.approx(slope) and fit.intercept == pytest.approx(intercept)
    assert (round(fit.slope, 6), round(fit.intercept, 6), fit.n, fit.last_month) == (-10.7, 201.8, 4, "2024-05")
    ahead = forecast.forecast_next(_series(spark)).orderBy("month").collect()
    assert [tuple(r) for r in ahead] == [("2024-06", 159), ("2024-07", 148), ("2024-08", 138)]


def test_trend_line_per_row(spark):
    rows = forecast.trend_with_ma(_series(spark)).orderBy("month").collect()
    assert [round(r.trend_line, 6) for r in rows] == [201.8, 191.1, 180.4, 169.7]
    assert str(rows[0].month_dt) == "2024-01-01"


def test_one_point_and_empty_series(spark):
    one = spark.createDataFrame([("2024-01", 100)], "month string, revenue bigint")
    fit = forecast.linear_trend_fit(one).collect()
    assert [(r.slope, r.intercept, r.n) for r in fit] == [(None, None, 1)]
    assert [tuple(r) for r in forecast.forecast_next(one).orderBy("month").collect()] \
        == [("2024-02", None), ("2024-03", None), ("2024-04", None)]
    assert forecast.trend_with_ma(one).first().trend_line is None
    empty = spark.createDataFrame([], "month string, revenue bigint")
    assert forecast.linear_trend_fit(empty).count() == 0
    assert forecast.forecast_next(empty).count() == 0


def test_grouped_fits_equal_separate_fits(spark):
    rng = np.random.default_rng(7)
    rows = [(g, f"2024-{m:02d}", int(rng.integers(-500, 5000)))
            for g in ("a", "b", "c") for m in range(1, 13) if not (g == "b" and m % 4 == 0)]
    rows.append(("d", "2024-03", 7))
    df = spark.createDataFrame(rows, "g string, month string, revenue bigint")
    grouped = {r.g: r for r in forecast.linear_trend_fit(df, ["g"]).collect()}
    for g in ("a", "b", "c"):
        ys = [y for gg, _, y in rows if gg == g]
        slope, intercept = np.polyfit(np.arange(len(ys)), ys, 1)
        assert grouped[g].slope == pytest.approx(slope, rel=1e-12)
        assert grouped[g].intercept == pytest.approx(intercept, rel=1e-12)
    assert grouped["d"].slope is None and grouped["d"].n == 1
    ma = forecast.moving_average(df, ["g"]).where("g = 'b'").orderBy("month").collect()
    ys = pd.Series([y for gg, _, y in rows if gg == "b"]).rolling(3).mean().tolist()
    assert [r.moving_avg_3m for r in ma][2:] == pytest.approx(ys[2:])


def test_half_to_even_forecast_rounding(spark):
    # Least-squares lines of 0, 1, 1 and 0, 0, 1 pass 5/3, 13/6, 8/3 and 4/3, 11/6, 7/3; halves come from four points.
    def ahead(*values):
        df = spark.createDataFrame([(f"2024-{i + 1:02d}", v) for i, v in enumerate(values)],
                                   "month string, revenue bigint")
        return [r.forecast_revenue for r in forecast.forecast_next(df).orderBy("month").collect()]
    assert ahead(0, 1, 1) == [2, 2, 3]
    assert ahead(0, 0, 0, 1) == [1, 1, 2]  # 1.0, 1.3, 1.6
    assert ahead(0, 1, 0, 2) == [2, 2, 3]  # 2.0, 2.5, 3.0
    # The line passes exactly -167242.5; slope and intercept rounded to doubles would land just below it.
    assert ahead(441524, 281047, 21143, 42948)[0] == -167242


def test_backtest_matches_numpy_on_held_out_months(spark):
    ys = [120, 90, 150, 160, 130, 170, 200, 180]
    df = spark.createDataFrame([(f"2024-{i + 1:02d}", y) for i, y in enumerate(ys)], "month string, revenue bigint")
    got = [tuple(r) for r in forecast.forecast_backtest(df).orderBy("month").collect()]
    slope, intercept = np.polyfit(np.arange(5), ys[:5], 1)
    expected = [(f"2024-{x + 1:02d}", ys[x], int(np.round(intercept + slope * x)),
                 ys[x] - int(np.round(intercept + slope * x))) for x in (5, 6, 7)]
    assert got == expected
    short = spark.createDataFrame([("2024-01", 5), ("2024-02", 6), ("2024-03", 7), ("2024-04", 9)],
                                  "month string, revenue bigint")
    assert [r.forecast_revenue for r in forecast.forecast_backtest(short).collect()] == [None, None, None]
