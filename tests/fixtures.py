"""Small hand-built tables with odd rows, shared by the tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from brickyard import schemas


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T02:00:00")


def date(day: str | None) -> dt.date | None:
    return dt.date.fromisoformat(day) if day else None


PRODUCTS = [
    ("P001", "Widget", "A", D("60.00"), D("100.00")),
    ("P002", "Widget", "B", D("30.00"), D("50.00")),
    ("P003", "Gadget", "B", D("10.00"), D("25.00")),
]

CUSTOMERS = [
    ("C001", "Retailer", "Delhi"),
    ("C002", "Contractor", "Noida"),
    ("C003", "Retailer", "Gurgaon"),
]

# T1 is an exact copy and T3 a copied bad row; T4 merges only after its
# missing discount reads as 0; T5 is one id on two different lines; T6 and T7
# carry unknown keys; T8 and T9 have null and zero quantities; March has no sales.
_LINES = [
    ("T1", "2024-01-05", "P001", "C001", 2, "100", "0", "200.00", "60", "120"),
    ("T1", "2024-01-05", "P001", "C001", 2, "100", "0", "200.00", "60", "120"),
    ("T2", "2024-01-20", "P002", "C002", 1, "50", "10", "45.00", "30", "30"),
    ("T3", "2024-02-03", "P001", "C001", -1, "100", "0", "300.00", "60", "180"),
    ("T3", "2024-02-03", "P001", "C001", -1, "100", "0", "300.00", "60", "180"),
    ("T4", "2024-02-10", "P003", "C002", 2, "25", None, "45.00", "10", "20"),
    ("T4", "2024-02-10", "P003", "C002", 2, "25", "0", "45.00", "10", "20"),
    ("T5", "2024-04-01", "P002", "C001", 3, "50", "5", "142.50", "30", "90"),
    ("T5", "2024-04-01", "P002", "C001", 4, "50", "0", "200.00", "30", "120"),
    ("T6", "2024-05-02", "P999", "C002", 1, "10", "0", "10.00", "5", "5"),
    ("T7", "2024-05-09", "P001", "C999", 1, "100", "0", "100.00", "60", "60"),
    ("T8", "2024-05-10", "P001", "C001", None, "100", "0", "100.00", "60", "60"),
    ("T9", "2024-05-11", "P001", "C001", 0, "100", None, "0.00", "60", "0"),
]


def _money(x):
    return None if x is None else D(x).quantize(D("0.01"))


SALES_RAW = [
    (tid, date(day), pid, cid, qty, _money(price), _money(disc), _money(net), _money(cost), _money(total),
     ts(day) + dt.timedelta(days=1 + i % 3))
    for i, (tid, day, pid, cid, qty, price, disc, net, cost, total) in enumerate(_LINES)
]


def frames(spark):
    return (spark.createDataFrame(SALES_RAW, schemas.SALES_RAW),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
            spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS))
