"""Quarantine, purchase planning, product classes and sheets on small hand-built tables; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from brickyard import jobs, schemas
from brickyard.operators import assortment, dashboard, demand, forecast, inventory, masters, planning, quality, reports
from tests.conftest import same_rows, tables_dir
from tests.fixtures import frames, ts

STOCK = "product_id string, month string, sold bigint, closing_stock bigint, reorder_level bigint"


def _stock(spark, rows):
    return spark.createDataFrame(rows, STOCK).selectExpr(
        "product_id", "month", "0L AS opening_stock", "0L AS procured", "sold", "closing_stock", "reorder_level",
        "timestamp'2024-07-01 00:00:00' AS snapshot_at")


def _line(tid, qty, discount, loaded):
    return (tid, dt.date(2024, 1, 5), "P001", "C001", qty, D("10.00"), discount and D(discount), D("10.00"),
            D("5.00"), D("5.00"), ts(loaded))


def test_quarantine_keeps_the_first_loaded_copy(spark):
    raw = spark.createDataFrame([
        _line("T1", 1, "0.00", "2024-01-07"), _line("T1", 1, None, "2024-01-06"), _line("T1", 1, "0.00", "2024-01-06"),
        _line("T1", 1, "0.00", "2024-01-06"), _line("T1", 2, "0.00", "2024-01-06"), _line("T2", None, None, "2024-01-06"),
        _line("T2", None, None, "2024-01-06"), _line("T3", 0, "5.00", "2024-01-06"), _line("T4", -1, "5.00", "2024-01-06"),
    ], schemas.SALES_RAW)
    removed = quality.removed_lines(raw)
    got = sorted((r.transaction_id, r.reason, str(r.discount_pct), r.loaded_at.day) for r in removed.collect())
    assert got == [("T1", "copy", "0.00", 6), ("T1", "copy", "0.00", 7), ("T1", "copy", "None", 6),
                   ("T2", "missing_quantity", "None", 6), ("T2", "missing_quantity", "None", 6),
                   ("T3", "bad_quantity", "5.00", 6), ("T4", "bad_quantity", "5.00", 6)]
    assert quality.removed_lines(raw.limit(0)).count() == 0


def test_quarantine_writes_many_copies_in_lots(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_PER_TASK", 7)
    raw = spark.createDataFrame([_line("T1", 1, "0.00", "2024-01-06")] * 30, schemas.SALES_RAW)
    assert quality.removed_lines(raw).count() == 29
    assert quality.removed_lines(raw).distinct().count() == 1


def test_reorder_plan_by_hand(spark):
    # A sells 10, 20, 30: the line goes on with 40, 50, 60. B has one month. C falls, so its demand is 0.
    # D's line passes 0.5, 0.2 and -0.1, 0.6 in all; E's last row is older than the latest month; X is unknown.
    stock = _stock(spark, [("A", "2024-01", 10, 0, 5), ("A", "2024-03", 20, 0, 5), ("A", "2024-04", 30, 100, 5),
                           ("B", "2024-04", 7, 1, None), ("C", "2024-03", 90, 0, 5), ("C", "2024-04", 0, 3, 5),
                           ("D", "2024-01", 2, 0, 0), ("D", "2024-02", 1, 0, 0), ("D", "2024-03", 1, 0, 0),
                           ("D", "2024-04", 1, 0, 0), ("E", "2024-03", 50, 0, 5), ("X", "2024-04", 5, 0, 5)])
    products = spark.createDataFrame([("A", "a", "k", D("2.50"), D("9.00")), ("B", "b", None, None, D("9.00")),
                                      ("C", "c", "k", D("1.00"), D("9.00")), ("D", "d", "k", D("1.00"), D("9.00")),
                                      ("E", "e", "k", D("1.00"), D("9.00"))], schemas.PRODUCTS)
    got = sorted(tuple(r) for r in planning.reorder_plan(stock, products).collect())
    assert got == [("A", "a", 100, 5, 150, 55, D("137.50")), ("B", "b", 1, 120, 21, 140, None),
                   ("C", "c", 3, 5, 0, 2, D("2.00")), ("D", "d", 0, 0, 1, 1, D("1.00"))]


def test_slow_moving_stock_by_hand(spark):
    stock = _stock(spark, [("A", "2024-01", 90, 0, 5), ("A", "2024-03", 20, 0, 5), ("A", "2024-04", 30, 100, 5),
                           ("B", "2024-04", 0, 8, 5), ("C", "2024-04", 1, 0, 5), ("D", "2024-03", 1, 9, 5)])
    products = spark.createDataFrame([(p, p.lower(), "k", D("2.50"), D("9.00")) for p in "ABCD"], schemas.PRODUCTS)
    got = [tuple(r) for r in planning.slow_moving_stock(stock, products).collect()]
    assert got == [("B", "b", "k", 8, 0, None, D("20.00")), ("A", "a", "k", 100, 50, 6.0, D("250.00"))]


def _sold(spark, revenue):
    clean = spark.createDataFrame(list(revenue.items()), "product_id string, net_revenue decimal(18,2)")
    return clean, spark.createDataFrame([(p,) for p in "ABCDE"], "product_id string")


def test_abc_classes_by_hand(spark):
    # B and C tie; the products before D hold exactly 80 %, those before A exactly 95 %; E sold nothing, X is unknown.
    clean, products = _sold(spark, {"B": D(40), "C": D(40), "D": D(15), "A": D(5), "X": D(900)})
    got = [tuple(r)[:1] + tuple(r)[2:] for r in assortment.abc_classes(clean, products).orderBy("revenue_rank").collect()]
    assert got == [("B", 1, 0.4, "A"), ("C", 2, 0.8, "A"), ("D", 3, 0.95, "B"), ("A", 4, 1.0, "C"), ("E", 5, 1.0, "C")]
    clean, products = _sold(spark, {"X": D(900)})
    rows = assortment.abc_classes(clean, products).orderBy("revenue_rank").collect()
    assert [(r.product_id, r.cumulative_share, r.abc_class) for r in rows] == [(p, None, "C") for p in "ABCDE"]


def test_cross_sell_pairs_equal_brute_force_over_several_blocks(spark):
    bought = {c: {p for p in range(11) if c == 0 or (c * 7 + p * p) % 5 < 2 or (p < 2 and c % 3 == 0)} for c in range(23)}
    rows = [(f"C{c}", f"P{p:02d}") for c, own in bought.items() for p in own]
    baskets = spark.createDataFrame(rows, "customer_id string, product_id string")
    expected, buyers = [], len({c for c, _ in rows})
    for a in range(11):
        for b in range(a + 1, 11):
            both, na, nb = (sum(s <= own for own in bought.values()) for s in ({a, b}, {a}, {b}))
            if both >= 0.2 * buyers and both * buyers > na * nb:
                expected.append((f"P{a:02d}", f"P{b:02d}", both, na, nb, both * buyers / (na * nb)))
    assert expected
    same_rows(assortment.cross_sell_pairs(baskets, 0.2, block_products=4, block_customers=5).collect(), expected)
    assert assortment.cross_sell_pairs(baskets.limit(0)).collect() == []


def test_one_label_per_spelling(spark):
    odd = ["Tile", "Tile", "tile ", " TILE", "Floor  \tTile", "Floor Tile", "floor tile", "Café", "Cafe",
           "cafe", " 　", "", None]
    master = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "id int, city string")
    labels = masters.labels(master, ["city"])
    assert {r.stored_value: (r.label, r.row_count) for r in labels.collect()} == {
        "Tile": ("Tile", 2), "tile ": ("Tile", 1), " TILE": ("Tile", 1), "Floor  \tTile": ("Floor Tile", 1),
        "Floor Tile": ("Floor Tile", 1), "floor tile": ("Floor Tile", 1), "Café": ("Café", 1), "Cafe": ("Cafe", 1),
        "cafe": ("Cafe", 1), " 　": (None, 1), "": (None, 1)}
    once = masters.conform(master, labels, ["city"])
    assert once.columns == master.columns and once.count() == len(odd)
    same_rows(masters.conform(once, masters.labels(once, ["city"]), ["city"]).collect(), once.collect())


def test_summary_sheets_number_rows_and_cells(spark):
    raw, products, customers = frames(spark)
    clean = quality.sales_clean(raw)
    series = reports.monthly_revenue_trend(clean).where("month IS NOT NULL")
    cells = dashboard.summary_sheets(
        reports.revenue_by_category(clean, products), forecast.trend_with_ma(series), forecast.forecast_next(series),
        reports.customer_segment(clean, customers), reports.city_performance(clean, customers),
        reports.ranked_products(clean, products, 10)).collect()
    sheets = {}
    for c in cells:
        sheets.setdefault(c.sheet, {}).setdefault(c.row_no, {})[c.column_no] = (c.label, c.value)
    assert {s: sorted(rows) for s, rows in sheets.items()} == {
        "Category_Summary": [1, 2], "Monthly_Summary": [1, 2, 3, 4, 5, 6, 7], "Customer_Segment": [1, 2],
        "City_Summary": [1, 2], "Top10_Products": [1, 2, 3]}
    # Category B: 45 + 45 + 142.50 + 200 = 432.50; its lines cost 30 + 20 + 90 + 120.
    assert sheets["Category_Summary"][1] == {1: ("category", "B"), 2: ("total_revenue", "433"),
                                             3: ("gross_margin", "173"), 4: ("margin_pct", "39.9")}
    assert sheets["Monthly_Summary"][1] == {1: ("Month", "2024-01"), 2: ("Revenue", "245"),
                                            3: ("3-Month Moving Avg", None)}
    assert sheets["Monthly_Summary"][5] == {1: ("Month", "2024-06"), 2: ("Forecast Revenue", "159")}
    assert sheets["Top10_Products"][1] == {1: ("Product Name", "Widget"), 2: ("Category", "B"),
                                           3: ("Units Sold", "8"), 4: ("Revenue", "388")}


def test_kpis_by_hand(spark):
    # Known products earn 300 (A) and 432.50 (B); unknown T6 and customer C999 still count as transactions.
    raw, products, customers = frames(spark)
    clean = quality.sales_clean(raw)
    expected = (733, (120 + 173) / 733, 7 + 0, 2)
    got = dashboard.kpis_from_facts(dashboard.line_facts(clean), products, customers).first()
    assert tuple(got) == pytest.approx(expected)
    by_reports = dashboard.dashboard_kpis(reports.revenue_by_category(clean, products),
                                          reports.customer_segment(clean, customers), clean).first()
    assert tuple(got) == tuple(by_reports)


def test_demand_model_beats_the_mean_on_held_out_months(spark):
    folder = tables_dir("sf0.01")
    rows = jobs.demand_forecast_model(spark, folder).collect()
    assert all(r.forecast_units >= 0 for r in rows)
    history = {}
    for r in inventory.latest_snapshots(spark.read.parquet(f"{folder}/inventory.parquet")).collect():
        history.setdefault(r.product_id, {})[r.month] = r.sold
    before = {p: [s for m, s in h.items() if m < "2026-04"] for p, h in history.items()}
    assert len(rows) == 6 * sum(map(bool, before.values()))
    error = baseline = 0.0
    for r in rows:
        assert r.sold == history[r.product_id].get(r.month)
        if r.sold is not None:
            mean = sum(before[r.product_id]) / len(before[r.product_id])
            error += abs(r.forecast_units - r.sold) / max(1, mean)
            baseline += abs(mean - r.sold) / max(1, mean)
    assert error < 0.8 * baseline


def test_demand_model_on_short_and_empty_series(spark):
    columns = "product_id string, month string, sold bigint"
    assert demand.demand_forecast(spark.createDataFrame([], columns)).collect() == []
    assert demand.demand_forecast(spark.createDataFrame([("A", "2024-03", 5)], columns)).collect() == []
    rows = spark.createDataFrame([("A", "2024-01", 5), ("A", "2024-04", 9), ("B", "2024-04", 9)], columns)
    got = demand.demand_forecast(rows).orderBy("month").collect()
    assert [(r.product_id, r.month, r.sold) for r in got] == [
        ("A", f"2024-{m:02d}", 9 if m == 4 else None) for m in range(2, 8)]


def test_margin_by_product_by_hand(spark):
    raw, products, _ = frames(spark)
    got = [tuple(r) for r in reports.margin_by_product(quality.sales_clean(raw), products).collect()]
    # P001: 200 + 100 earned, 120 + 60 spent. P002: 45 + 142.50 + 200, 30 + 90 + 120. P003: 45, 20.
    assert got == [("P002", "Widget", "B", 8, 388, 148, 38.1), ("P001", "Widget", "A", 3, 300, 120, 40.0),
                   ("P003", "Gadget", "B", 2, 45, 25, 55.6)]
