"""Units sold, the stock ledger, snapshot checks and at-risk lists on hand-built cases."""

from __future__ import annotations

import datetime as dt

import numpy as np

from brickyard import schemas
from brickyard.operators import inventory
from tests.fixtures import frames


def _receipts(spark, rows):
    return spark.createDataFrame(
        [(i, pid, dt.date.fromisoformat(day), qty) for i, (pid, day, qty) in enumerate(rows)], schemas.RECEIPTS)


def _counts(spark, rows):
    return spark.createDataFrame([(pid, n, dt.date(2023, 12, 31)) for pid, n in rows], schemas.OPENING_COUNTS)


def test_units_sold_counts_raw_copies_and_fills_empty_months(spark):
    raw, products, _ = frames(spark)
    got = {(r.product_id, r.month): r.sold for r in inventory.monthly_units_sold(raw, products).collect()}
    assert [got[("P001", f"2024-0{m}")] for m in range(1, 6)] == [4, 0, 0, 0, 1]
    assert len(got) == 3 * 5 and ("P999", "2024-05") not in got


def test_ledger_floors_every_month(spark):
    units = spark.createDataFrame([("P1", "2024-01", 3), ("P1", "2024-02", 30), ("P1", "2024-03", 4),
                                   ("P1", "2024-04", 1)], "product_id string, month string, sold bigint")
    receipts = _receipts(spark, [("P1", "2024-01-03", 5), ("P1", "2024-02-10", 5), ("P1", "2024-03-01", 12),
                                 ("P1", "2024-03-20", 8), ("P1", "2024-04-02", None), ("P9", "2024-01-01", 50)])
    ledger = inventory.inventory_ledger(units, receipts, _counts(spark, [("P1", 10)])).orderBy("month").collect()
    assert [(r.opening_stock, r.procured, r.sold, r.closing_stock) for r in ledger] == [
        (10, 5, 3, 12), (12, 5, 30, 0), (0, 20, 4, 16), (16, 0, 1, 15)]
    outs = inventory.ledger_stockouts(inventory.inventory_ledger(units, receipts, _counts(spark, [("P1", 10)])))
    assert [(r.month, r.lost_units) for r in outs.collect()] == [("2024-02", 13)]


def test_ledger_equals_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    units, receipts, counts, expected = [], [], [], {}
    for p in range(6):
        pid = f"P{p}"
        stock = int(rng.integers(0, 30)) if p else None
        if stock is not None:
            counts.append((pid, stock))
        stock = stock or 0
        for m in months:
            sold = int(rng.integers(0, 40))
            got = int(rng.integers(0, 25))
            units.append((pid, m, sold))
            receipts.append((pid, f"{m}-15", got))
            closing = max(0, stock + got - sold)
            expected[(pid, m)] = (stock, got, sold, closing)
            stock = closing
    ledger = inventory.inventory_ledger(
        spark.createDataFrame(units, "product_id string, month string, sold bigint"),
        _receipts(spark, receipts), _counts(spark, counts))
    got = {(r.product_id, r.month): (r.opening_stock, r.procured, r.sold, r.closing_stock) for r in ledger.collect()}
    assert got == expected
    assert min(v[3] for v in got.values()) >= 0


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(pid, m, o, p, s, c, lvl, dt.datetime.fromisoformat(at)) for pid, m, o, p, s, c, lvl, at in rows],
        schemas.INVENTORY)


def test_at_risk_uses_the_table_latest_month_and_a_strict_comparison(spark):
    _, products, _ = frames(spark)
    inv = _snapshots(spark, [
        ("P001", "2024-05", 150, 0, 31, 119, 120, "2024-06-01T00:00:00"),
        ("P001", "2024-05", 150, 0, 31, 119, 120, "2024-06-01T00:00:00"),
        ("P002", "2024-05", 130, 0, 10, 120, 120, "2024-06-01T00:00:00"),
        ("P003", "2024-04", 10, 0, 5, 5, 120, "2024-05-01T00:00:00"),
        ("P003", "2024-05", 10, 0, 5, 5, None, "2024-06-01T00:00:00"),
        ("P999", "2024-05", 10, 0, 9, 1, 120, "2024-06-01T00:00:00"),
    ])
    assert [(r.product_id, r.closing_stock) for r in inventory.at_risk_inventory(inv, products).collect()] == [
        ("P001", 119), ("P001", 119)]
    assert [(r.product_id, r.closing_stock) for r in inventory.at_risk_latest_snapshot(inv, products).collect()] \
        == [("P001", 119)]


def test_latest_snapshot_wins_and_checks_flag_issues(spark):
    inv = _snapshots(spark, [
        ("P1", "2024-01", 10, 5, 3, 12, 120, "2024-02-01T00:00:00"),
        ("P1", "2024-02", 12, 5, 30, 0, 120, "2024-03-01T00:00:00"),
        ("P1", "2024-02", 12, 5, 10, 7, 120, "2024-03-04T00:00:00"),
        ("P1", "2024-03", 5, 20, 4, 21, 120, "2024-04-01T00:00:00"),
        ("P1", "2024-05", 21, 0, 1, 20, 120, "2024-06-01T00:00:00"),
        ("P2", "2024-01", 1, 1, 1, 1, 120, "2024-02-01T00:00:00"),
        ("P2", "2024-01", 1, 1, 1, 1, 120, "2024-02-01T00:00:00"),
    ])
    latest = {(r.product_id, r.month): r.closing_stock for r in inventory.latest_snapshots(inv).collect()}
    assert latest == {("P1", "2024-01"): 12, ("P1", "2024-02"): 7, ("P1", "2024-03"): 21,
                      ("P1", "2024-05"): 20, ("P2", "2024-01"): 1}
    issues = sorted(tuple(r) for r in inventory.inventory_ledger_check(inv).collect())
    assert issues == [("P1", "2024-03", "chain"), ("P1", "2024-05", "gap")]
