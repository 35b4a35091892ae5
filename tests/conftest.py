"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from brickyard.session import build_session

TABLES = ("products", "customers", "sales_raw", "inventory", "receipts", "opening_counts", "catalog_feed",
          "supplier_offers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("brickyard-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, Decimal):
        return ("d", value)
    return ("v", value)


def _key(row):
    return tuple((k, round(v, 4) if k == "f" and v is not None and math.isfinite(v) else v)
                 for k, v in (_norm(x) for x in row))


def same_rows(actual, expected, rel=1e-9, ordered=False):
    """Assert two row lists are equal as multisets (floats compared with a tolerance)."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        sort = lambda rows: sorted(rows, key=lambda r: repr(_key(r)))
        a, e = sort(a), sort(e)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            nx, ny = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{ra} != {re_}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), f"{ra} != {re_}"
            else:
                assert nx[1] == ny[1], f"{ra} != {re_}"
