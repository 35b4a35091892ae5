"""Supplier costs, stock age, year-on-year effects, cube, retention and buyers on small hand-built tables; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from brickyard import jobs, schemas
from brickyard.operators import buyers, exploration, inventory, quality, sourcing
from brickyard.plans import loads
from tests.conftest import same_rows, tables_dir
from tests.fixtures import date, frames, ts

LINES = "product_id string, customer_id string, date date, quantity bigint, net_revenue decimal(18,2), total_cost decimal(18,2)"

OFFERS = [  # offer, supplier, product, cost, valid from, received
    (1, "S1", "P1", "10.00", "2024-01-01", "2023-12-01"),
    (2, "S1", "P1", "10.00", "2024-02-01", "2024-01-01"),  # the same cost goes on
    (3, "S1", "P1", None, "2024-03-01", "2024-02-01"),     # not offered in March
    (4, "S1", "P1", "9.00", "2024-04-01", "2024-03-01"),
    (5, "S1", "P1", "8.00", "2024-04-01", "2024-03-05"),   # corrects the entry before
    (6, "S1", "P1", "7.50", "2024-04-01", "2024-03-05"),   # received together with it under a higher id
    (7, "S2", "P1", "9.50", "2024-01-15", "2024-05-01"),   # late
    (8, "S2", "P2", None, "2024-01-01", "2023-12-01"),
]
PERIODS = [("S1", "P1", date("2024-01-01"), date("2024-02-29"), D("10.00")),
           ("S1", "P1", date("2024-04-01"), None, D("7.50")), ("S2", "P1", date("2024-01-15"), None, D("9.50"))]


def _offers(spark, rows=OFFERS):
    return spark.createDataFrame([(i, s, p, c and D(c), date(v), ts(r)) for i, s, p, c, v, r in rows], schemas.SUPPLIER_OFFERS)


def test_cost_history_by_hand(spark):
    same_rows(sourcing.cost_history(_offers(spark)).collect(), PERIODS)
    assert sourcing.cost_history(_offers(spark, [])).collect() == []


def test_merged_history_does_not_depend_on_order_or_repeats(spark, tmp_path):
    random.seed(3)
    for n in range(2):
        rows, store = random.sample(OFFERS, len(OFFERS)), str(tmp_path / f"store{n}")
        for part in (rows[:3], rows[3:], rows[:5], []):
            loads.merge_supplier_offers(spark, _offers(spark, part), store)
        same_rows(loads.read_cost_history(spark, store).collect(), PERIODS)


def test_sourcing_plan_by_hand(spark):
    history = sourcing.cost_history(_offers(spark, [*OFFERS, (9, "S0", "P1", "7.50", "2024-05-01", "2024-01-01")]))
    stock = spark.createDataFrame([("P1", "2024-03"), ("P1", "2024-04")], "product_id string, month string")
    products = spark.createDataFrame([("P1", D("7.00")), ("P2", D("1.00")), ("P3", None)],
                                     "product_id string, unit_cost decimal(18,2)")
    reorders = spark.createDataFrame([("P1", 4), ("P2", 5), ("P3", 6)], "product_id string, order_quantity bigint")
    got = sourcing.sourcing_plan(reorders, history, stock, products).collect()
    same_rows(got, [("P1", 4, "S0", D("7.50"), D("30.00"), D("-2.00")), ("P2", 5, None, None, None, None),
                    ("P3", 6, None, None, None, None)])


def test_missed_savings_by_hand(spark):
    lines = spark.createDataFrame([
        ("P1", "C1", date("2024-02-29"), 2, D(0), D("30.00")),  # 9.50 each from S2
        ("P1", "C1", date("2024-02-29"), 1, D(0), D("9.00")), ("P1", "C1", date("2023-12-31"), 9, D(0), D("99.00")),
        ("P1", "C1", None, 9, D(0), D("99.00")), ("P2", "C1", date("2024-02-01"), 1, D(0), D("5.00")),
        ("PX", "C1", date("2024-02-01"), 1, D(0), D("5.00"))], LINES)
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    got = sourcing.missed_savings(lines, products, sourcing.cost_history(_offers(spark))).collect()
    same_rows(got, [("P1", 3, 2, D("39.00"), D("28.50"), D("10.50")), ("P2", 1, 0, D(0), D(0), D(0))])


def test_stock_ageing_by_hand(spark):
    ledger = spark.createDataFrame([
        ("A", "2023-12", 5, 12), ("A", "2024-01", 0, 9), ("A", "2024-02", 4, 7),   # 4 + 3 of 5
        ("B", "2023-12", 2, 9), ("B", "2024-01", 0, 9), ("B", "2024-02", 1, 9),    # 1 + 2, 6 from the opening count
        ("C", "2023-12", 2, 9), ("C", "2024-01", 3, 9), ("C", "2024-02", 7, 0)],
        "product_id string, month string, procured bigint, closing_stock bigint")
    products = spark.createDataFrame([("A", D("2.50")), ("B", None), ("C", D(1))], "product_id string, unit_cost decimal(18,2)")
    same_rows(inventory.stock_ageing(ledger, products).collect(), [
        ("A", "2024-02", 4, 0, D("10.00")), ("A", "2023-12", 3, 2, D("7.50")),
        ("B", "2024-02", 1, 0, None), ("B", "2023-12", 2, 2, None), ("B", "opening", 6, None, None)])


def test_revenue_bridge_by_hand(spark):
    def line(product, day, quantity, revenue):
        return product, "C1", date(day), quantity, D(revenue), D(0)

    lines = spark.createDataFrame([
        line("A", "2023-01-05", 3, "10.00"), line("A", "2024-01-07", 4, "12.00"),  # a unit more at 3.333…
        line("B", "2023-01-05", 1, "7.00"), line("C", "2024-01-05", 1, "5.00"), line("D", "2023-03-05", 1, "9.00"),
        line("X", "2022-01-05", 1, "9.00"), line("A", None, 1, "9.00")], LINES)
    products = spark.createDataFrame([("A", "k"), ("B", "k"), ("C", None), ("D", "k")], "product_id string, category string")
    same_rows(exploration.revenue_bridge(lines, products).collect(), [
        ("2024-01", "k", D("17.00"), D("12.00"), D("3.33"), D("-1.33"), D("0.00"), D("-7.00")),
        ("2024-01", None, D("0.00"), D("5.00"), D("0.00"), D("0.00"), D("5.00"), D("0.00"))])


def test_sales_cube_counts_ids_once_per_group(spark):
    raw, products, customers = frames(spark)
    cube = exploration.sales_cube(exploration.cube_lines(quality.sales_clean(raw), products, customers)).collect()
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in cube}
    assert len(rows) == len(cube) and len({r.grouped_by for r in cube}) == 16
    # T1, T2, T4 and twice T5, whose two lines share one id.
    assert rows["", None, None, None, None] == (D("632.50"), D("252.50"), 4, 2)
    assert rows["month,category", "2024-04", "B", None, None] == (D("342.50"), D("132.50"), 1, 1)
    assert rows["customer_type", None, None, "Retailer", None] == (D("542.50"), D("212.50"), 2, 1)
    empty = exploration.cube_lines(quality.sales_clean(raw.limit(0)), products, customers)
    assert exploration.sales_cube(empty).collect() == []


def test_retention_by_hand(spark):
    lines = spark.createDataFrame([("P", c, date(d), 1, D(10), D(0)) for c, d in [
        ("C1", "2023-12-01"), ("C1", "2023-12-09"), ("C1", "2024-02-01"), ("C2", "2023-12-01"), ("C3", "2024-02-01"),
        ("C9", "2024-05-01"), ("C1", None)]], LINES)
    customers = spark.createDataFrame([("C1",), ("C2",), ("C3",), ("C4",)], "customer_id string")
    same_rows(buyers.customer_retention(lines, customers).collect(), [
        ("2023-12", "2023-12", 0, 2, 2, 1.0, D(30)), ("2023-12", "2024-01", 1, 2, 0, 0.0, D(0)),
        ("2023-12", "2024-02", 2, 2, 1, 0.5, D(10)), ("2024-02", "2024-02", 0, 1, 1, 1.0, D(10))])
    assert buyers.customer_retention(lines.limit(0), customers).collect() == []


def test_suspect_quantities_by_hand(spark):
    # Quartiles of 1 to 8 are 2 and 6, so 18 is still usual and 19 is not; a single line is never suspect.
    rows = [("T", date("2024-01-01"), p, "C", q, D(1), i) for i, (p, q) in enumerate(
        [*(("A", q) for q in range(1, 7)), ("A", 18), ("A", 19), ("B", 5000)])]
    clean = spark.createDataFrame(rows, "transaction_id string, date date, product_id string, customer_id string, "
                                        "quantity bigint, net_revenue decimal(18,2), n int")
    got = quality.suspect_quantities(clean).collect()
    assert [(r.product_id, r.quantity, r.lower_quartile, r.upper_quartile) for r in got] == [("A", 19, 2, 6)]


def test_buyer_model_beats_the_share_of_buyers(spark):
    rows = jobs.next_month_buyers(spark, tables_dir("sf0.01")).collect()
    held = [r for r in rows if r.bought is not None]
    assert len(held) * 2 == len(rows) and {r.month for r in rows} == {"2026-06", "2026-07"}
    assert all(0 <= r.probability <= 1 for r in rows)
    share = sum(r.bought for r in held) / len(held)
    error = sum((r.probability - r.bought) ** 2 for r in held) / len(held)
    assert error < 0.97 * share * (1 - share)


@pytest.mark.parametrize("months, expected", [([], 0), ([["2024-01"]], 0), ([["2024-01"], ["2024-02"]], 2),
                                              ([["2024-01", "2024-03"], ["2024-02"]], 4)])
def test_buyer_model_on_short_histories(spark, months, expected):
    lines = spark.createDataFrame([(f"C{i}", dt.date.fromisoformat(m + "-05")) for i, own in enumerate(months) for m in own],
                                  "customer_id string, date date")
    customers = spark.createDataFrame([(f"C{i}",) for i in range(3)], "customer_id string")
    got = buyers.next_month_buyers(buyers.purchase_months(lines, customers)).collect()
    assert len(got) == expected and all(0 <= r.probability <= 1 for r in got)


def test_sales_cube_tells_ids_apart_in_every_set(spark):
    # Made-up lines: C1 and C2 stay in one segment and city, C3 moves, C4 buys once, C5 has neither.
    places = {"C1": [("a", "x")], "C2": [("a", "y")], "C3": [("a", "x"), ("b", "x")], "C4": [("b", "y")], "C5": [(None, None)]}
    rows = [(month, category, *places[c][i % len(places[c])], f"T{i % 5}", c, D("1.00"), D("0.50"))
            for i, (c, month, category) in enumerate(
                [(c, m, k) for c in ("C1", "C2", "C3", "C5") for m in ("2024-01", None, "2024-02") for k in ("k", "l")]
                + [("C4", "2024-01", "k")])]
    lines = spark.createDataFrame(rows, "month string, category string, customer_type string, city string, "
                                  "transaction_id string, customer_id string, net_revenue decimal(18,2), margin decimal(18,2)")
    expected = {}
    for inside in range(16):
        names = ",".join(n for i, n in enumerate(exploration.DIMENSIONS) if inside >> i & 1)
        for row in rows:
            group = expected.setdefault((names, *[row[i] if inside >> i & 1 else None for i in range(4)]), (set(), set()))
            group[0].add(row[4])
            group[1].add(row[5])
    cube = exploration.sales_cube(lines).collect()
    assert {tuple(r)[:5]: (r.transactions, r.customers) for r in cube} == {
        key: (len(ids), len(buyers)) for key, (ids, buyers) in expected.items()}
    assert len(cube) == len(expected)
    # Only the customer who moved is told apart for all 16 sets.
    every_set = exploration._different(lines, "customer_id", "customers")[-1]
    assert every_set.agg({"customers": "max"}).first()[0] == 1
