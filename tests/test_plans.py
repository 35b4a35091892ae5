"""Physical plans: scans read only the columns a job needs, filters reach the Parquet reader."""

from __future__ import annotations

import re

import pytest

from brickyard import jobs
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw_read_schemas(plan: str) -> list[set[str]]:
    schemas = []
    for scan in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*sales_raw\.parquet", plan):
        schemas.append({c.split("#")[0] for c in scan.split(",")})
    return schemas


@pytest.mark.parametrize("name, expected", [
    ("monthly_units_sold", {"product_id", "date", "quantity"}),
    ("late_load_audit", {"date", "loaded_at"}),
    ("audit_summary", {"transaction_id", "quantity", "discount_pct"}),
    ("season_factor_by_date", {"date"}),
])
def test_scans_read_only_needed_columns(spark, name, expected):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    read = _raw_read_schemas(plan)
    assert read and all(cols <= expected for cols in read), read


def test_cleaning_never_reads_load_time_and_pushes_the_quantity_filter(spark):
    plan = _plan(jobs.revenue_by_category(spark, tables_dir("sf0.001")))
    assert all("loaded_at" not in cols for cols in _raw_read_schemas(plan))
    assert "GreaterThan(quantity,0)" in plan


def test_reports_aggregate_before_joining_the_master(spark):
    plan = _plan(jobs.revenue_by_category(spark, tables_dir("sf0.001")))
    join_at = plan.find("Join")
    assert join_at > 0
    below_join = plan[join_at:]
    assert "HashAggregate(keys=[product_id" in below_join


@pytest.mark.parametrize("name", ["orphan_sales_audit", "inject_defects"])
def test_sales_are_scanned_and_cleaned_once(spark, name):
    assert len(_raw_read_schemas(_plan(getattr(jobs, name)(spark, tables_dir("sf0.001"))))) == 1


def test_sample_filters_lines_before_removing_copies(spark):
    plan = _plan(jobs.sales_sample(spark, tables_dir("sf0.001")))
    lines, ids = plan.split("Subquery", 1)
    assert "transaction_id" in lines[lines.rfind("Filter"):]
    assert {"transaction_id", "quantity"} in _raw_read_schemas(plan)
