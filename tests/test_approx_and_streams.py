"""Estimated counts stay within 2 % of exact; every stream ends equal to its batch report."""

from __future__ import annotations

import datetime
import math

import pytest

from brickyard import jobs, schemas
from brickyard.operators import inventory, quality, reports
from brickyard.plans import loads
from brickyard.sources.tables import read_table
from brickyard.streaming import sales as streams
from brickyard.operators import sql
from tests.conftest import duck, same_rows, tables_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_estimates_within_two_percent(spark, folder):
    path = tables_dir(folder)
    exact_city = {r.city: (r.revenue, r.transactions) for r in jobs.city_performance(spark, path).collect()}
    approx_city = {r.city: (r.revenue, r.transactions) for r in jobs.approx_city_transactions(spark, path).collect()}
    assert approx_city.keys() == exact_city.keys()
    for city, (revenue, n) in exact_city.items():
        assert approx_city[city][0] == revenue
        assert math.isclose(approx_city[city][1], n, rel_tol=0.02)
    exact_seg = {r.customer_type: (r.revenue, r.num_customers) for r in jobs.customer_segment(spark, path).collect()}
    approx_seg = {r.customer_type: (r.revenue, r.num_customers)
                  for r in jobs.approx_segment_buyers(spark, path).collect()}
    assert approx_seg.keys() == exact_seg.keys()
    for seg, (revenue, n) in exact_seg.items():
        assert approx_seg[seg][0] == revenue and math.isclose(approx_seg[seg][1], n, rel_tol=0.02)
    exact_kpi = jobs.dashboard_kpis(spark, path).first()
    approx_kpi = jobs.dashboard_kpis_approx(spark, path).first()
    assert tuple(approx_kpi)[:3] == tuple(exact_kpi)[:3]
    assert math.isclose(approx_kpi.active_customers, exact_kpi.active_customers, rel_tol=0.02)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """The odd tables' sales lines as a sequence of files in loaded_at order, halves apart."""
    base = tmp_path_factory.mktemp("streams")
    raw = read_table(spark, tables_dir("odd"), "sales_raw")
    cut = raw.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    return str(base), raw.where(raw.loaded_at <= cut), raw.where(raw.loaded_at > cut)


def _run(spark, feed, name, start):
    base, first, second = feed
    source = f"{base}/{name}/source"
    for part in (first, second):
        part.repartition(3).write.mode("append").parquet(source)
        start(streams.raw_stream(spark, source, 1), f"{base}/{name}").awaitTermination()
    return f"{base}/{name}"


def test_streamed_reports_equal_batch_reports(spark, feed):
    path = tables_dir("odd")
    raw = read_table(spark, path, "sales_raw")
    products, customers = read_table(spark, path, "products"), read_table(spark, path, "customers")
    clean = quality.sales_clean(raw)

    out = _run(spark, feed, "dups", lambda s, b: streams.start_duplicate_ids(s, f"{b}/log", f"{b}/ckpt"))
    same_rows(streams.duplicate_ids_view(spark, f"{out}/log").collect(), quality.audit_duplicate_ids(raw).collect())

    out = _run(spark, feed, "units", lambda s, b: streams.start_units_sold(s, f"{b}/log", f"{b}/ckpt"))
    units = duck(path).execute(sql.load("raw_units_by_product_month")).fetchall()
    same_rows(streams.units_sold_view(spark, f"{out}/log").collect(), units)

    out = _run(spark, feed, "cat", lambda s, b: streams.start_category_revenue(s, products, f"{b}/log", f"{b}/ckpt"))
    same_rows(streams.category_revenue_view(spark, f"{out}/log").collect(),
              reports.revenue_by_category(clean, products).collect())

    out = _run(spark, feed, "city", lambda s, b: streams.start_city_revenue(s, customers, f"{b}/log", f"{b}/ckpt"))
    same_rows(streams.city_revenue_view(spark, f"{out}/log").collect(),
              reports.city_performance(clean, customers).collect())

    def audits(s, b):
        streams.start_line_audits(s, f"{b}/audits", f"{b}/ckpt_a").awaitTermination()
        return streams.start_duplicate_ids(s, f"{b}/dups", f"{b}/ckpt_d")
    out = _run(spark, feed, "audit", audits)
    same_rows(streams.audit_summary_view(spark, f"{out}/audits", f"{out}/dups").collect(),
              quality.audit_summary(raw).collect())


def test_streams_keep_one_state_on_disk_whatever_the_session_has(spark, feed):
    key, own = "spark.sql.streaming.stateStore.providerClass", spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass")
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    customers = read_table(spark, tables_dir("odd"), "customers")
    source = f"{feed[0]}/state/source"
    feed[1].write.parquet(source)
    spark.conf.set(key, in_memory)
    try:
        query = streams.start_city_revenue(streams.raw_stream(spark, source), customers,
                                           f"{feed[0]}/state/log", f"{feed[0]}/state/ckpt")
        assert spark.conf.get(key) == in_memory
        query.awaitTermination()
    finally:
        spark.conf.set(key, own)
    states = query.lastProgress["stateOperators"]
    assert [s["operatorName"] for s in states] == ["dedupe"]
    assert any(name.startswith("rocksdb") for name in states[0]["customMetrics"])


def test_streams_with_many_keys_keep_no_total_per_key_in_state(spark, tmp_path):
    source = f"{tmp_path}/source"
    for quantity in (2, -1, 5):  # one line a file, and one file a micro-batch
        spark.createDataFrame([("T1", datetime.date(2024, 1, 5), "P1", quantity)],
                              "transaction_id string, date date, product_id string, quantity bigint") \
            .coalesce(1).write.mode("append").parquet(source)
    for name, start in (("ids", streams.start_duplicate_ids), ("units", streams.start_units_sold)):
        start(streams.raw_stream(spark, source, 1), f"{tmp_path}/{name}", f"{tmp_path}/{name}_ckpt").awaitTermination()
        assert (tmp_path / f"{name}_ckpt" / "commits").exists()
        assert not (tmp_path / f"{name}_ckpt" / "state").exists()
    assert [tuple(r) for r in streams.duplicate_ids_view(spark, f"{tmp_path}/ids").collect()] == [("T1", 3)]
    assert [tuple(r) for r in streams.units_sold_view(spark, f"{tmp_path}/units").collect()] == [("P1", "2024-01", 7)]


def test_streamed_snapshots_equal_batch_merge(spark, tmp_path):
    inv = read_table(spark, tables_dir("odd"), "inventory")
    cut = inv.selectExpr("percentile_approx(snapshot_at, 0.5)").first()[0]
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    for part in (inv.where(inv.snapshot_at <= cut), inv.where(inv.snapshot_at > cut)):
        part.repartition(2).write.mode("append").parquet(source)
        streams.start_inventory_merge(streams.inventory_stream(spark, source, 1), table,
                                      str(tmp_path / "ckpt")).awaitTermination()
    same_rows(loads.read_inventory_table(spark, table).collect(), inventory.latest_snapshots(inv).collect())
    assert schemas.INVENTORY_COLUMNS == loads.read_inventory_table(spark, table).columns
