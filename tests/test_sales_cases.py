"""Audits, cleaning and reports on hand-computed cases, including row order."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from brickyard import schemas
from brickyard.operators import dashboard, quality, reports
from tests.fixtures import frames


def test_audits_count_every_stored_row(spark):
    raw, _, _ = frames(spark)
    assert quality.audit_summary(raw).collect()[0].asDict() == {
        "bad_quantity_rows": 3, "missing_discount_rows": 2, "duplicate_transaction_ids": 4}
    assert quality.audit_bad_quantity(raw).first()[0] == 3
    assert quality.audit_missing_discount(raw).first()[0] == 2
    dups = {r.transaction_id: r.occurrences for r in quality.audit_duplicate_ids(raw).collect()}
    assert dups == {"T1": 2, "T3": 2, "T4": 2, "T5": 2}


def test_audits_of_an_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], schemas.SALES_RAW)
    assert tuple(quality.audit_summary(empty).first()) == (0, 0, 0)


def test_cleaning_keeps_distinct_valid_rows(spark):
    raw, _, _ = frames(spark)
    clean = quality.sales_clean(raw)
    assert sorted(r.transaction_id for r in clean.collect()) == ["T1", "T2", "T4", "T5", "T5", "T6", "T7"]
    assert clean.schema == schemas.SALES_CLEAN
    assert clean.where(F.col("discount_pct").isNull()).count() == 0


def test_cleaning_is_idempotent_and_ignores_partitioning(spark):
    raw, _, _ = frames(spark)
    once = quality.sales_clean(raw)
    assert sorted(quality.sales_clean(once.withColumn("loaded_at", F.current_timestamp())).collect()) \
        == sorted(once.collect())
    assert sorted(quality.sales_clean(raw.repartition(5)).collect()) == sorted(once.collect())


def test_reports_on_hand_computed_values(spark):
    raw, products, customers = frames(spark)
    clean = quality.sales_clean(raw)
    assert [tuple(r) for r in reports.revenue_by_category(clean, products).collect()] == [
        ("B", 433, 173, 39.9), ("A", 300, 120, 40.0)]
    assert [tuple(r) for r in reports.monthly_revenue_trend(clean).collect()] == [
        ("2024-01", 245), ("2024-02", 45), ("2024-04", 343), ("2024-05", 110)]
    assert [tuple(r) for r in reports.top_products(clean, products).collect()] == [
        ("Widget", "B", 8, 388), ("Widget", "A", 3, 300), ("Gadget", "B", 2, 45)]
    assert [tuple(r) for r in reports.customer_segment(clean, customers).collect()] == [
        ("Retailer", 1, 543, 543), ("Contractor", 1, 100, 100)]
    assert [tuple(r) for r in reports.city_performance(clean, customers).collect()] == [
        ("Delhi", 543, 2), ("Noida", 100, 3)]


def test_kpis_sum_rounded_report_values(spark):
    raw, products, customers = frames(spark)
    clean = quality.sales_clean(raw)
    kpis = dashboard.dashboard_kpis(reports.revenue_by_category(clean, products),
                                    reports.customer_segment(clean, customers), clean).first()
    assert (kpis.total_revenue, kpis.total_transactions, kpis.active_customers) == (733, 7, 2)
    assert abs(kpis.gross_margin_ratio - 293 / 733) < 1e-15
    shown = {r.kpi: r.display for r in dashboard.kpi_display(
        dashboard.dashboard_kpis(reports.revenue_by_category(clean, products),
                                 reports.customer_segment(clean, customers), clean)).collect()}
    assert shown == {"Total Revenue": "733", "Gross Margin %": "40.0%", "Total Transactions": "7",
                     "Active Customers": "2"}


def test_kpis_over_no_sales(spark):
    _, products, customers = frames(spark)
    clean = quality.sales_clean(spark.createDataFrame([], schemas.SALES_RAW))
    kpis = dashboard.dashboard_kpis(reports.revenue_by_category(clean, products),
                                    reports.customer_segment(clean, customers), clean).first()
    assert tuple(kpis) == (0, None, 0, 0)
    shown = {r.kpi: r.display for r in dashboard.kpi_display(
        dashboard.dashboard_kpis(reports.revenue_by_category(clean, products),
                                 reports.customer_segment(clean, customers), clean)).collect()}
    assert shown["Gross Margin %"] == ""


def test_zero_revenue_category_has_null_margin_percent(spark):
    _, products, _ = frames(spark)
    clean = spark.createDataFrame([
        ("T1", None, "P003", "C001", 1, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"))],
        schemas.SALES_CLEAN)
    assert [tuple(r) for r in reports.revenue_by_category(clean, products).collect()] == [("B", 0, 0, None)]


def test_top_products_break_ties_on_product_id(spark):
    products = spark.createDataFrame(
        [(f"P{i:03d}", f"Item {i}", "A", D("1.00"), D("2.00")) for i in range(1, 13)], schemas.PRODUCTS)
    lines = [(f"T{i}", None, f"P{i:03d}", "C1", 1, D("2.00"), D("0.00"),
              D("50.00") if i in (3, 9, 12) else D(f"{100 + i}.00"), D("1.00"), D("1.00"))
             for i in range(1, 13)]
    clean = spark.createDataFrame(lines, schemas.SALES_CLEAN)
    names = [r.product_name for r in reports.top_products(clean, products).collect()]
    assert names == [f"Item {i}" for i in (11, 10, 8, 7, 6, 5, 4, 2, 1, 3)]


def test_chart_labels_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 2345678), ("b", 25000), ("c", 0), ("d", 123456789)],
                               "category string, total_revenue bigint")
    got = {r.category: r.revenue_label for r in dashboard.category_chart_series(df).collect()}
    assert got == {"a": "23.5L", "b": "0.3L", "c": "0.0L", "d": "1234.6L"}


def test_defects_are_planted_by_key(spark):
    rows = [(f"T{n:011d}", None, "P1", "C1", 5, D("1.00"), D("5.00"), D("5.00"), D("1.00"), D("5.00"))
            for n in (1000, 1004, 1005, 1009, 1010, 2500, 7777)]
    planted = quality.inject_defects(spark.createDataFrame(rows, schemas.SALES_CLEAN))
    got = sorted((r.transaction_id[-4:], r.quantity, r.discount_pct) for r in planted.collect())
    assert got == [("1000", -1, D("5.00")), ("1000", -1, D("5.00")), ("1004", -1, D("5.00")),
                   ("1005", 5, None), ("1005", 5, None), ("1009", 5, None), ("1010", 5, D("5.00")),
                   ("2500", 5, D("5.00")), ("2500", 5, D("5.00")), ("7777", 5, D("5.00"))]


def test_orphan_audit_reports_both_reasons(spark):
    raw, products, customers = frames(spark)
    got = {r.reason: (r.lines, r.revenue)
           for r in quality.orphan_sales_audit(quality.sales_clean(raw), products, customers).collect()}
    assert got == {"unknown_product": (1, 10), "unknown_customer": (1, 100)}
    clean = quality.sales_clean(raw).where(F.col("transaction_id").isin("T1", "T2"))
    got = {r.reason: (r.lines, r.revenue)
           for r in quality.orphan_sales_audit(clean, products, customers).collect()}
    assert got == {"unknown_product": (0, 0), "unknown_customer": (0, 0)}


def test_summary_sheets_label_and_format_columns(spark):
    raw, products, customers = frames(spark)
    clean = quality.sales_clean(raw)
    sheet = dashboard.report_table(reports.revenue_by_category(clean, products), dashboard.CATEGORY_SHEET)
    assert [tuple(r) for r in sheet.collect()] == [("B", "433", "173", "39.9"), ("A", "300", "120", "40.0")]
    sheet = dashboard.report_table(reports.city_performance(clean, customers), dashboard.CITY_SHEET)
    assert sheet.columns == ["City", "Revenue", "Transactions"]
    big = spark.createDataFrame([("X", 1234567, 2)], "city string, revenue bigint, transactions bigint")
    assert tuple(dashboard.report_table(big, dashboard.CITY_SHEET).first()) == ("X", "1,234,567", 2)


def test_ratios_just_under_a_half_round_down(spark):
    df = spark.sql("""SELECT CAST(n AS DECIMAL(28,2)) n, CAST(d AS DECIMAL(28,2)) d FROM VALUES
        (4994999.99, 10000000.00), (4995000.00, 10000000.00), (-4995000.00, 10000000.00), (1.00, 0.00), (null, 1.00) t(n, d)""")
    assert [r[0] for r in df.select(reports.margin_percent(F.col("n"), F.col("d"))).collect()] == [49.9, 50.0, -50.0, None, None]
    average = reports.rounded_ratio(F.lit(9999.99).cast("decimal(28,2)"), F.lit(20000)).cast("bigint")
    assert spark.range(1).select(average).first()[0] == 0
