"""Property checks against plain-Python versions on generated inputs (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brickyard import jobs, schemas
from brickyard.operators import forecast, inventory, quality
from tests.conftest import tables_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

line = st.tuples(
    st.sampled_from(["T1", "T2", "T3"]),
    st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 2, 1), None]),
    st.sampled_from(["P1", "P2"]),
    st.sampled_from(["C1", "C2 "]),
    st.one_of(st.none(), st.integers(-2, 3)),
    st.sampled_from([D("1.00"), D("2.50")]),
    st.sampled_from([None, D("0.00"), D("5.00")]),
    st.sampled_from([D("1.00"), D("2.38")]),
    st.sampled_from([D("0.50")]),
    st.sampled_from([D("0.50"), D("1.00")]),
    st.just(dt.datetime(2024, 3, 1)),
)


@SETTINGS
@given(st.lists(line, max_size=25))
def test_cleaning_equals_set_semantics_and_is_idempotent(spark, rows):
    raw = spark.createDataFrame(rows, schemas.SALES_RAW)
    expected = {r[:6] + (r[6] if r[6] is not None else D("0.00"),) + r[7:10]
                for r in rows if r[4] is not None and r[4] > 0}
    got = quality.sales_clean(raw).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    again = quality.sales_clean(quality.sales_clean(raw).withColumn("loaded_at", F.current_timestamp()))
    assert again.count() == len(expected)


@SETTINGS
@given(st.integers(0, 50), st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=14))
def test_ledger_equals_the_recurrence(spark, initial, months):
    keys = [f"{2024 + i // 12}-{i % 12 + 1:02d}" for i in range(len(months))]
    units = spark.createDataFrame([("P1", k, sold) for k, (sold, _) in zip(keys, months)],
                                  "product_id string, month string, sold bigint")
    receipts = spark.createDataFrame(
        [(i, "P1", dt.date.fromisoformat(k + "-10"), got) for i, (k, (_, got)) in enumerate(zip(keys, months))],
        schemas.RECEIPTS)
    counts = spark.createDataFrame([("P1", initial, dt.date(2023, 12, 31))], schemas.OPENING_COUNTS)
    got = [(r.opening_stock, r.closing_stock)
           for r in inventory.inventory_ledger(units, receipts, counts).orderBy("month").collect()]
    stock, expected = initial, []
    for sold, received in months:
        closing = max(0, stock + received - sold)
        expected.append((stock, closing))
        stock = closing
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(-10_000, 10_000_000), min_size=2, max_size=40))
def test_fit_equals_numpy(spark, ys):
    series = spark.createDataFrame([(f"{2000 + i // 12}-{i % 12 + 1:02d}", y) for i, y in enumerate(ys)],
                                   "month string, revenue bigint")
    fit = forecast.linear_trend_fit(series).first()
    slope, intercept = np.polyfit(np.arange(len(ys)), ys, 1)
    assert abs(fit.slope - slope) <= 1e-6 * max(1.0, abs(slope))
    assert abs(fit.intercept - intercept) <= 1e-6 * max(1.0, abs(intercept))
    ahead = [r.forecast_revenue for r in forecast.forecast_next(series)
             .orderBy("month").collect()]
    assert all(abs(a - (intercept + slope * (len(ys) - 1 + h))) <= 0.5 + 1e-6 * abs(a)
               for a, h in zip(ahead, (1, 2, 3)))


def test_results_do_not_depend_on_partition_count(spark):
    folder = tables_dir("odd")
    names = ["revenue_by_category", "city_performance", "inventory_ledger", "forecast_by_product",
             "flatten_catalog", "dashboard_kpis"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {name: sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
                          for name in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["17"]


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = tables_dir("odd")
    names = ["late_load_audit", "calendar_spine", "revenue_by_season", "monthly_revenue_trend",
             "at_risk_latest_snapshot", "inventory_ledger_check"]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = {name: sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
                             for name in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
