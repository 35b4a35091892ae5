"""Sources, sinks, stored tables, incremental loads and streams, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from brickyard import jobs, schemas
from brickyard.operators import catalog, quality, reports
from brickyard.operators.ordering import exclusive_prefix_sum
from brickyard.plans import export, loads
from brickyard.sources import catalog as named, csv
from brickyard.sources.csv import csv_scan, csv_sink
from brickyard.streaming import sales as streams
from tests.conftest import same_rows
from tests.fixtures import CUSTOMERS, PRODUCTS, SALES_RAW, frames, ts

# Made-up lines whose text needs quoting or must survive untrimmed.
AWKWARD = [
    ("T1", dt.date(2024, 1, 2), "P1, big", ' C"1', 3, D("1.50"), None, D("4.50"), D("1.00"), D("3.00"),
     dt.datetime(2024, 1, 3, 1, 2, 3, 456789)),
    ("T2 ", None, "Ø ç ²", "", None, D("0.00"), D("2.50"), D("-1.00"), D("0.00"), D("0.00"),
     dt.datetime(2024, 1, 4, 0, 0, 0)),
]


def _write_tables(spark, folder, sales=SALES_RAW):
    raw, products, customers = (spark.createDataFrame(sales, schemas.SALES_RAW),
                                spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
                                spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS))
    raw.write.parquet(f"{folder}/sales_raw.parquet")
    products.write.parquet(f"{folder}/products.parquet")
    customers.write.parquet(f"{folder}/customers.parquet")
    spark.createDataFrame([("P001", "2024-05", 500, 1, 1, 500, 120, dt.datetime(2024, 6, 1))],
                          schemas.INVENTORY).write.parquet(f"{folder}/inventory.parquet")
    return folder


def test_csv_round_trip_keeps_values_exactly(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, schemas.SALES_RAW)
    path = str(tmp_path / "export")
    csv_sink(df, path)
    same_rows(csv_scan(spark, path, schemas.SALES_RAW).collect(), df.collect())


def test_csv_scan_fails_on_an_unparseable_value(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(schemas.SALES_RAW.fieldNames())
    path.write_text(header + "\nT1,2024-01-02,P1,C1,three,1.00,0,1.00,1.00,1.00,2024-01-03T00:00:00.000000Z\n")
    with pytest.raises(Exception):
        csv_scan(spark, str(path), schemas.SALES_RAW).collect()


def test_csv_scan_refuses_to_round_a_decimal(spark, tmp_path):
    path = tmp_path / "rates.csv"
    for text, good in (("12.34", True), ("12.340", True), ("12.345", False), ("1234.5", False), ("x", False)):
        path.write_text(f"id,rate\n1,{text}\n2,\n")
        scan = csv_scan(spark, str(path), schemas.T.StructType.fromDDL("id bigint, rate decimal(5,2)"))
        if good:
            assert [tuple(r) for r in scan.collect()] == [(1, D("12.34")), (2, None)]
        else:
            with pytest.raises(Exception):
                scan.collect()


def test_csv_sink_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "report")
    csv_sink(spark.createDataFrame([(1,)], "x int"), path)
    report = spark.createDataFrame([("a,b", 1, 2, None)], "category string, total_revenue bigint, "
                                                          "gross_margin bigint, margin_pct double")
    csv_sink(report, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = open(os.path.join(path, files[0])).read()
    assert len(files) == 1 and text == 'category,total_revenue,gross_margin,margin_pct\n"a,b",1,2,\n'


def test_large_csv_exports_come_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv_sink(spark.range(35).coalesce(1), str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 4
    assert csv_scan(spark, str(tmp_path / "rows"), spark.range(1).schema, multi_line=True).distinct().count() == 35


def test_clean_table_is_rebuilt_only_after_a_load_or_a_stop(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), tmp_path / "store"
    files = lambda: sorted(f.name for f in (store / "sales_clean").glob("*.parquet"))
    _write_day(spark, landing, "day=1", SALES_RAW[:4])
    loads.nightly_sales_load(spark, landing, str(store))
    built = files()
    loads.nightly_sales_load(spark, landing, str(store))
    assert files() == built
    (store / "sales_clean" / "_SUCCESS").unlink()
    loads.nightly_sales_load(spark, landing, str(store))
    assert files() != built
    _write_day(spark, landing, "day=2", SALES_RAW[4:])
    clean = loads.nightly_sales_load(spark, landing, str(store))
    same_rows(clean.collect(), quality.sales_clean(spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)).collect())


def test_named_tables_replace_and_rerun(spark, tmp_path):
    raw, products, customers = frames(spark)
    named.table_replace(products, "customers_test_view")
    assert named.table_replace(customers, "customers_test_view").count() == 3
    clean = quality.sales_clean(raw)
    for _ in range(2):
        stored = named.table_create_as(spark, "default.clean_test", clean, str(tmp_path / "clean"))
    assert stored.count() == 7


def test_export_is_rerunnable_and_writes_empty_reports(spark, tmp_path):
    tables = _write_tables(spark, str(tmp_path / "tables"))
    out = str(tmp_path / "out")
    first = {r.report: r.row_count for r in export.export_reports(spark, tables, out).collect()}
    second = {r.report: r.row_count for r in export.export_reports(spark, tables, out).collect()}
    assert first == second
    assert first == {"revenue_by_category": 2, "monthly_revenue_trend": 4, "top10_products": 3,
                     "customer_segment": 2, "at_risk_inventory": 0, "city_performance": 2,
                     "monthly_trend_with_ma": 4, "revenue_forecast_next3": 3}
    empty = [f for f in os.listdir(f"{out}/at_risk_inventory") if f.endswith(".csv")]
    assert open(f"{out}/at_risk_inventory/{empty[0]}").read().startswith("product_id,product_name")
    built = {r.table_name: r.row_count for r in export.dashboard_tables(spark, tables, str(tmp_path / "d")).collect()}
    assert built == {"kpis": 1, "kpi_display": 4, "category_summary": 2, "monthly_summary": 7,
                     "customer_segment": 2, "city_summary": 2, "top10_products": 3, "sales_sample": 7}


def _write_day(spark, landing, name, rows):
    df = spark.createDataFrame(rows, schemas.SALES_RAW)
    csv_sink(df, f"{landing}/{name}", single_file=True)


def test_nightly_load_rejects_bad_files_and_resumes(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    _write_day(spark, landing, "day1", SALES_RAW[:5])
    _write_day(spark, landing, "day2", SALES_RAW[5:9])
    bad_dir = tmp_path / "landing" / "day3"
    bad_dir.mkdir()
    (bad_dir / "part.csv").write_text(",".join(schemas.SALES_RAW.fieldNames()) +
                                      "\nT77,2024-02-30,P001,C001,1,1.00,0,1.00,1.00,1.00,"
                                      "2024-03-01T00:00:00.000000Z\n")
    loads.nightly_sales_load(spark, landing, store)
    assert [r.source_file for r in loads.rejected_files(spark, store).collect()] == ["day3/part.csv"]
    _write_day(spark, landing, "day4", SALES_RAW[9:])
    clean = loads.nightly_sales_load(spark, landing, store).collect()
    again = loads.nightly_sales_load(spark, landing, store).collect()
    expected = quality.sales_clean(spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)).collect()
    same_rows(clean, expected)
    same_rows(again, expected)
    staging = tmp_path / "store" / "_staging"
    assert not staging.exists() or not any(staging.iterdir())


def test_nightly_load_takes_odd_names_and_rejects_wrong_headers(spark, tmp_path):
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    landing.mkdir()
    names = schemas.SALES_RAW.fieldNames()
    header = ",".join(names)
    swapped = header.replace("net_revenue", "#").replace("unit_price", "net_revenue").replace("#", "unit_price")
    line = "T{},2024-02-03,P001,C001,1,1.00,{},1.00,1.00,1.00,2024-03-01T00:00:00.000000Z\n"
    # Made-up files: three good ones, then one for each fault.
    files = {"night 1.csv": f"{header}\n" + line.format(1, "2.5"), "50%25+[a].csv": f"{header}\n" + line.format(2, ""),
             "header only.csv": f"{header}\n", "swapped.csv": f"{swapped}\n" + line.format(3, "0"),
             "headless.csv": line.format(4, "0"), "too precise.csv": f"{header}\n" + line.format(5, "2.505")}
    for name, text in files.items():
        (landing / name).write_text(text)
    for _ in range(2):
        clean = loads.nightly_sales_load(spark, str(landing), store).collect()
        assert sorted((r.transaction_id, r.discount_pct) for r in clean) == [("T1", D("2.50")), ("T2", D("0.00"))]
        rejected = [tuple(r) for r in loads.rejected_files(spark, store).orderBy("source_file").collect()]
        assert rejected == [("headless.csv", 1), ("swapped.csv", 2), ("too precise.csv", 1)]
    listed = spark.read.parquet(f"{store}/loaded_files")
    assert sorted(r.source_file for r in listed.collect()) == sorted(files)


def test_nightly_load_stopped_before_its_last_step_is_done_again(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), tmp_path / "store"
    _write_day(spark, landing, "day1", SALES_RAW[:5])
    loads.nightly_sales_load(spark, landing, str(store))
    (store / "loaded_files").rename(tmp_path / "lost")  # as if the run had stopped before listing its files
    _write_day(spark, landing, "day2", SALES_RAW[5:])
    loads.nightly_sales_load(spark, landing, str(store))
    assert spark.read.parquet(str(store / "sales_raw")).count() == len(SALES_RAW)


def test_clean_upsert_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "clean")
    raw = spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)
    for part in (SALES_RAW[:4], SALES_RAW[:4], SALES_RAW[4:9], SALES_RAW[2:]):
        loads.merge_clean_batch(spark, spark.createDataFrame(part, schemas.SALES_RAW), table)
    same_rows(loads.read_clean_table(spark, table).collect(), quality.sales_clean(raw).collect())


def test_clean_upsert_writes_a_small_batch_to_one_file(spark, tmp_path):
    lines = [(f"T{n}", *SALES_RAW[0][1:]) for n in range(50)]
    loads.merge_clean_batch(spark, spark.createDataFrame(lines, schemas.SALES_RAW), str(tmp_path / "clean"))
    assert len(list((tmp_path / "clean").glob("*/*.parquet"))) == 1
    assert loads.read_clean_table(spark, str(tmp_path / "clean")).count() == 50


def test_snapshot_merge_keeps_latest_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "inv")
    rows = [("P1", "2024-01", 1, 1, 1, 1, 120, dt.datetime(2024, 2, 1)),
            ("P1", "2024-01", 1, 1, 2, 0, 120, dt.datetime(2024, 2, 3)),
            ("P9", "2024-02", 5, 0, 1, 4, None, dt.datetime(2024, 3, 1))]
    later, earlier, other = (spark.createDataFrame([r], schemas.INVENTORY) for r in (rows[1], rows[0], rows[2]))
    for batch in (later, earlier, other, later):
        loads.merge_inventory_snapshots(spark, batch, table)
    got = sorted(tuple(r) for r in loads.read_inventory_table(spark, table).collect())
    assert got == sorted([rows[1], rows[2]])


def test_clean_stream_survives_a_restart(spark, tmp_path):
    feed, table, ckpt, log = (str(tmp_path / n) for n in ("feed", "table", "ckpt", "log"))
    raw = spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)
    for part, rows in enumerate((SALES_RAW[:6], SALES_RAW[6:])):
        spark.createDataFrame(rows, schemas.SALES_RAW).coalesce(1).write.mode("append").parquet(feed)
        streams.start_sales_clean(streams.raw_stream(spark, feed, 1), table, ckpt).awaitTermination()
        streams.start_monthly_revenue(streams.raw_stream(spark, feed, 1), log, ckpt + "_m").awaitTermination()
    same_rows(spark.read.schema(schemas.SALES_CLEAN).parquet(table).collect(),
              quality.sales_clean(raw).collect())
    assert sorted(tuple(r) for r in streams.monthly_revenue_view(spark, log).collect()) == [
        ("2024-01", 245), ("2024-02", 45), ("2024-04", 343), ("2024-05", 110)]


def _run_with_last_batch_replayed(spark, tmp_path, start):
    """Three files in three micro-batches; the last is done again, as after a stop before it was noted as complete."""
    feed, ckpt = str(tmp_path / "feed"), tmp_path / "ckpt"
    for rows in (SALES_RAW[:6], SALES_RAW[6:], SALES_RAW[:3] + SALES_RAW[-2:]):
        spark.createDataFrame(rows, schemas.SALES_RAW).coalesce(1).write.mode("append").parquet(feed)
        start(streams.raw_stream(spark, feed, 1), str(ckpt)).awaitTermination()
    for name in ("2", ".2.crc"):
        (ckpt / "commits" / name).unlink(missing_ok=True)
    start(streams.raw_stream(spark, feed, 1), str(ckpt)).awaitTermination()
    assert (ckpt / "commits" / "2").exists()
    assert not (ckpt / "state").exists()


def test_clean_stream_keeps_no_second_copy_of_its_lines(spark, tmp_path):
    table = str(tmp_path / "table")
    _run_with_last_batch_replayed(spark, tmp_path, lambda s, c: streams.start_sales_clean(s, table, c))
    same_rows(spark.read.schema(schemas.SALES_CLEAN).parquet(table).collect(),
              quality.sales_clean(spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)).collect())


def test_clean_stream_refuses_a_table_whose_new_files_would_stay_unseen(spark, tmp_path):
    (tmp_path / "table" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        streams.start_sales_clean(streams.raw_stream(spark, str(tmp_path)), str(tmp_path / "table"), str(tmp_path / "ckpt"))


def test_monthly_stream_counts_a_replayed_batch_once(spark, tmp_path):
    log = str(tmp_path / "log")
    _run_with_last_batch_replayed(spark, tmp_path, lambda s, c: streams.start_monthly_revenue(s, log, c))
    assert sorted(tuple(r) for r in streams.monthly_revenue_view(spark, log).collect()) == [
        ("2024-01", 245), ("2024-02", 45), ("2024-04", 343), ("2024-05", 110)]


def test_category_stream_counts_a_replayed_batch_once(spark, tmp_path):
    log = str(tmp_path / "log")
    clean = quality.sales_clean(spark.createDataFrame(SALES_RAW, schemas.SALES_RAW))
    products = clean.select("product_id", F.lit("all").alias("category")).distinct()
    _run_with_last_batch_replayed(spark, tmp_path, lambda s, c: streams.start_category_revenue(s, products, log, c))
    same_rows(streams.category_revenue_view(spark, log).collect(), reports.revenue_by_category(clean, products).collect())


def test_audit_stream_counts_a_replayed_batch_once(spark, tmp_path):
    log = str(tmp_path / "log")
    _run_with_last_batch_replayed(spark, tmp_path, lambda s, c: streams.start_line_audits(s, log, c))
    rows = SALES_RAW + SALES_RAW[:3] + SALES_RAW[-2:]
    raw = spark.createDataFrame(rows, schemas.SALES_RAW)
    got = spark.read.parquet(log).agg(F.sum("bad_quantity_added"), F.sum("missing_discount_added")).first()
    assert tuple(got) == tuple(quality.audit_summary(raw).first())[:2]


def test_merging_clean_stream_survives_a_restart(spark, tmp_path):
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))
    for rows in (SALES_RAW[:7], SALES_RAW[7:], SALES_RAW[:3]):
        spark.createDataFrame(rows, schemas.SALES_RAW).coalesce(1).write.mode("append").parquet(feed)
        streams.start_sales_clean_merge(streams.raw_stream(spark, feed, 1), table, ckpt).awaitTermination()
    same_rows(loads.read_clean_table(spark, table).collect(),
              quality.sales_clean(spark.createDataFrame(SALES_RAW, schemas.SALES_RAW)).collect())


def test_catalog_numbering_matches_a_plain_loop(spark):
    item = lambda n: (n, D("1.00"), D("2.00"))
    feeds = [(5, "B", dt.datetime(2024, 1, 2), [item("x"), item(None)]),
             (3, "A", dt.datetime(2024, 1, 2), [item("y")]),
             (9, "A", dt.datetime(2024, 1, 1), None),
             (1, "C", dt.datetime(2024, 1, 3), []),
             (2, "C", dt.datetime(2024, 1, 1), [item("z"), item("z"), item("w")])]
    df = spark.createDataFrame(feeds, schemas.CATALOG_FEED).repartition(4)
    got = sorted((r.product_id, r.product_name, r.category) for r in catalog.flatten_catalog(df).collect())
    expected, n = [], 0
    for _, cat, _, items in sorted(feeds, key=lambda f: (f[2], f[0])):
        for name, _, _ in items or []:
            n += 1
            expected.append((f"P{n:06d}", name, cat))
    assert got == sorted(expected)


def test_prefix_sum_over_many_partitions(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("w"))
    got = {r.id: r.before for r in exclusive_prefix_sum(df, ["id"], "w", "before", partitions=13).collect()}
    running, expected = 0, {}
    for i in range(500):
        expected[i] = running
        running += i % 7
    assert got == expected


@pytest.mark.parametrize("name", ["revenue_by_category", "city_performance", "monthly_trend_with_ma",
                                  "inventory_ledger", "forecast_by_product", "dashboard_kpis"])
def test_plans_stay_in_the_jvm_without_cross_products(spark, tmp_path, name):
    tables = _write_tables(spark, str(tmp_path / "tables"))
    for extra in ("receipts", "opening_counts"):
        schema = schemas.TABLES[extra]
        spark.createDataFrame([], schema).write.parquet(f"{tables}/{extra}.parquet")
    plan = getattr(jobs, name)(spark, tables)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def _exports(spark, folder, names):
    """CSV exports of small tables whose product names hold every kind of break and quote; made up for the test."""
    odd = ['a\nb', 'a\r\nb', 'a\rb', ' "x", y ', "", "\\", 'c,"\n']
    raw, products, customers = frames(spark)
    products = spark.createDataFrame([(f"P{i:03d}", name, "A", None, D("5.00")) for i, name in enumerate(odd)],
                                     schemas.PRODUCTS)
    stock = spark.createDataFrame([(f"P{i:03d}", "2024-05", 1, 0, 0, i, 120, ts("2024-06-01"))
                                   for i in range(len(odd))], schemas.INVENTORY)
    tables = {"products": products, "customers": customers, "sales_raw": raw, "inventory": stock}
    for name in names:
        csv_sink(tables[name], f"{folder}/{name}")
    return tables


def test_analysis_from_csv_reads_line_breaks_and_fails_before_it_writes(spark, tmp_path):
    tables = _exports(spark, f"{tmp_path}/in", ("products", "customers", "sales_raw", "inventory"))
    for name, df in tables.items():
        same_rows(csv_scan(spark, f"{tmp_path}/in/{name}", schemas.TABLES[name], multi_line=True).collect(), df.collect())
    totals = {r.report: (r.row_count, r.control_total)
              for r in export.analysis_from_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    # P001 to P003 are sold for 300, 187.50 + 200 and 45; all seven products are below 120 in stock: 0 + 1 + ... + 6.
    assert totals["at_risk_inventory"] == (7, 21)
    assert totals["revenue_by_category"][0] == 1 and totals["top10_products"][0] == 3
    assert sum(totals[n][0] for n in export.REPORTS) == sum(r[0] for r in totals.values())
    again = csv_scan(spark, f"{tmp_path}/out/top10_products", schemas.T.StructType.fromDDL(
        "product_name string, category string, units_sold bigint, revenue bigint"), multi_line=True)
    assert {r.product_name for r in again.collect()} == {"a\r\nb", "a\rb", ' "x", y '}
    before = sorted(str(p) for p in (tmp_path / "out").rglob("*"))
    for header, value in (("id,customer_type,city", "C001,Retailer,Delhi"), ("customer_id,customer_type", "C001,Retailer")):
        broken = tmp_path / f"broken-{len(header)}"
        _exports(spark, str(broken), ("products", "sales_raw", "inventory"))
        (broken / "customers").write_text(f"{header}\n{value}\n")
        with pytest.raises(Exception):
            export.analysis_from_csv(spark, str(broken), f"{tmp_path}/out")
    assert sorted(str(p) for p in (tmp_path / "out").rglob("*")) == before
