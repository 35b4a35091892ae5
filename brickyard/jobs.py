"""Ready-to-run analytics jobs over a folder of the distributor's Parquet tables.

Each function takes a session and the folder holding ``sales_raw.parquet``,
``products.parquet`` and the other tables, and returns the job's result as a
lazy DataFrame. Jobs that store tables write under the session's shared
folder (see :mod:`brickyard.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.dates import day_spine, month_key, season, season_factor
from brickyard.operators import (
    assortment,
    buyers,
    catalog,
    dashboard,
    demand,
    exploration,
    forecast,
    inventory,
    masters,
    planning,
    pricing,
    quality,
    reports,
    sourcing,
)
from brickyard.plans import export, ledger, loads
from brickyard.session import run_dir, stored_dir
from brickyard.sources import catalog as named
from brickyard.sources.tables import read_table, read_tables


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sales_clean(read_table(spark, tables_dir, "sales_raw"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Store a result as Parquet at ``path``, replacing the last run's, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- audits and cleaning -------------------------------------------------

def audit_bad_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales rows with a zero or negative quantity, every stored row counted."""
    return quality.audit_bad_quantity(read_table(spark, tables_dir, "sales_raw"))


def audit_missing_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales rows with no discount value."""
    return quality.audit_missing_discount(read_table(spark, tables_dir, "sales_raw"))


def audit_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids occurring on more than one raw row."""
    return quality.audit_duplicate_ids(read_table(spark, tables_dir, "sales_raw"))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three audit totals of the raw sales table in one row."""
    return quality.audit_summary(read_table(spark, tables_dir, "sales_raw"))


def sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table."""
    return _clean(spark, tables_dir)


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line that cleaning removes, with the reason, stored for correction at the source."""
    return _stored(quality.removed_lines(read_table(spark, tables_dir, "sales_raw")),
                   stored_dir(spark, "sales_quarantine"))


def suspect_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines with a quantity far above what is usual for the product."""
    return quality.suspect_quantities(_clean(spark, tables_dir))


def conformed_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both masters stored anew with one label per category, segment and city; returns the label of each spelling."""
    base = stored_dir(spark, "conformed_masters")
    fields = {"products": ["category"], "customers": ["customer_type", "city"]}
    rows = {name: read_table(spark, tables_dir, name) for name in fields}
    found = masters.labels(rows["products"], fields["products"]).unionByName(
        masters.labels(rows["customers"], fields["customers"]))
    labelled = _stored(found, f"{base}/labels")
    for name, own in fields.items():
        masters.conform(rows[name], labelled, own).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return labelled


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with the project's defects planted by key."""
    return quality.inject_defects(_clean(spark, tables_dir))


def defect_audit_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit totals over the clean table with planted defects: the audits must find them."""
    return quality.audit_summary(quality.inject_defects(_clean(spark, tables_dir)))


def orphan_sales_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines whose product or customer the masters lack."""
    t = read_tables(spark, tables_dir, "products", "customers")
    return quality.orphan_sales_audit(_clean(spark, tables_dir), t["products"], t["customers"])


INPUT_TABLES = ("products", "customers", "sales_raw", "inventory", "receipts",
                "opening_counts", "catalog_feed")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count of each input table."""
    return quality.table_row_counts(read_tables(spark, tables_dir, *INPUT_TABLES))


def price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines priced from the product master."""
    t = read_tables(spark, tables_dir, "sales_raw", "products")
    return pricing.price_lines(t["sales_raw"], t["products"])


# ---- reports -------------------------------------------------------------

def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, margin and margin percent per category."""
    return reports.revenue_by_category(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded clean revenue per calendar month."""
    return reports.monthly_revenue_trend(_clean(spark, tables_dir))


def top10_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest clean revenue."""
    return reports.top_products(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"), 10)


def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All products ranked by revenue and classed A, B or C by their place in cumulative revenue."""
    return assortment.abc_classes(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"))


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs that the same customers buy more often than chance suggests.

    Who bought what doesn't depend on copies of a line, so lines are only
    filtered, not compared with each other.
    """
    t = read_tables(spark, tables_dir, "sales_raw", "products", "customers")
    bought = (quality.clean_lines(t["sales_raw"]).select("customer_id", "product_id").distinct()
              .join(t["products"].select("product_id"), "product_id", "left_semi")
              .join(t["customers"].select("customer_id"), "customer_id", "left_semi"))
    return assortment.cross_sell_pairs(_stored(bought, f"{run_dir(spark, 'baskets')}/baskets"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers still buy in later months, and what they spend."""
    return buyers.customer_retention(_clean(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def next_month_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who will buy next month, by a model of all customers' purchases that is tested on the last month.

    The months in which somebody bought don't depend on copies of a line, so
    lines are only filtered, not compared with each other.
    """
    t = read_tables(spark, tables_dir, "sales_raw", "customers")
    months = buyers.purchase_months(quality.clean_lines(t["sales_raw"]), t["customers"])
    return buyers.next_month_buyers(_stored(months, f"{run_dir(spark, 'purchase_months')}/months"))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's revenue change on the same month a year earlier, by volume, price, new and dropped products."""
    return exploration.revenue_bridge(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals for every combination of month, category, customer segment and city."""
    t = read_tables(spark, tables_dir, "products", "customers")
    lines = exploration.cube_lines(_clean(spark, tables_dir), t["products"], t["customers"])
    return _stored(exploration.sales_cube(_stored(lines, f"{run_dir(spark, 'cube_lines')}/lines")),
                   stored_dir(spark, "sales_cube"))


def customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, revenue and revenue per buyer per customer segment."""
    return reports.customer_segment(_clean(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def city_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct transactions per city."""
    return reports.city_performance(_clean(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def approx_segment_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments with estimated buyer counts."""
    return reports.approx_segment_buyers(_clean(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def approx_city_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City performance with estimated distinct transaction counts."""
    return reports.approx_city_transactions(_clean(spark, tables_dir),
                                            read_table(spark, tables_dir, "customers"))


def margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, margin and margin percent per product, lowest margin first."""
    return reports.margin_by_product(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"))


def price_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines charged other than the list price, per product and month."""
    return reports.price_drift_audit(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"))


def late_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late raw lines were loaded, per sale month."""
    return quality.late_load_audit(read_table(spark, tables_dir, "sales_raw"))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded clean revenue per category and month."""
    return reports.monthly_revenue_by(_clean(spark, tables_dir), read_table(spark, tables_dir, "products"),
                                      "product_id", "category")


def monthly_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded clean revenue per city and month."""
    return reports.monthly_revenue_by(_clean(spark, tables_dir), read_table(spark, tables_dir, "customers"),
                                      "customer_id", "city")


def revenue_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue per demand season."""
    return reports.revenue_by_season(_clean(spark, tables_dir))


# ---- calendar ------------------------------------------------------------

def calendar_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last sales date, with month keys and day offsets."""
    dates = read_table(spark, tables_dir, "sales_raw").select("date")
    bounds = dates.agg(F.min("date").alias("start"), F.max("date").alias("end")).where(F.col("start").isNotNull())
    days = day_spine(bounds, keep_start=True)
    return days.select("date", month_key("date").alias("month"),
                       F.trunc("date", "month").alias("month_start"),
                       F.datediff("date", "start").cast("bigint").alias("day_index"))


def season_factor_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sales date with its demand season and factor."""
    dates = read_table(spark, tables_dir, "sales_raw").where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select("date", season("date").alias("season"),
                        season_factor("date").cast("double").alias("factor"))


# ---- forecasting ---------------------------------------------------------

def _company_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(_clean(spark, tables_dir)).where(F.col("month").isNotNull())


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-month moving average of monthly revenue."""
    return forecast.moving_average(_company_series(spark, tables_dir)).select(
        "month", "revenue", "moving_avg_3m")


def linear_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend line of monthly revenue."""
    return forecast.linear_trend_fit(_company_series(spark, tables_dir))


def monthly_trend_with_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with its moving average and trend value."""
    return forecast.trend_with_ma(_company_series(spark, tables_dir))


def revenue_forecast_next3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month revenue forecast from the linear trend."""
    return forecast.forecast_next(_company_series(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the three-month trend forecast on the last three months, held out."""
    return forecast.forecast_backtest(_company_series(spark, tables_dir))


def actual_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly actuals followed by the labelled forecast."""
    series = _company_series(spark, tables_dir)
    return forecast.actual_and_forecast(forecast.trend_with_ma(series),
                                        forecast.forecast_next(series))


def _series_by(spark: SparkSession, tables_dir: str, master: str, key: str, group: str) -> DataFrame:
    return reports.monthly_revenue_by(_clean(spark, tables_dir), read_table(spark, tables_dir, master),
                                      key, group, drop_null_months=True)


def forecast_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month forecast for every product category's own series."""
    series = _series_by(spark, tables_dir, "products", "product_id", "category")
    return forecast.forecast_next(series, ["category"])


def forecast_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month forecast for every city's own series."""
    series = _series_by(spark, tables_dir, "customers", "customer_id", "city")
    return forecast.forecast_next(series, ["city"])


def forecast_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month forecast for every customer segment's own series."""
    series = _series_by(spark, tables_dir, "customers", "customer_id", "customer_type")
    return forecast.forecast_next(series, ["customer_type"])


def _product_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_line_key(_clean(spark, tables_dir), "product_id")


def forecast_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month forecast for every product id seen in clean sales."""
    return forecast.forecast_next(_product_series(spark, tables_dir), ["product_id"])


def trend_fit_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend line for every product's monthly series."""
    return forecast.linear_trend_fit(_product_series(spark, tables_dir), ["product_id"])


def moving_average_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-month moving average of each product's monthly revenue."""
    return forecast.moving_average(_product_series(spark, tables_dir), ["product_id"]).select(
        "product_id", "month", "revenue", "moving_avg_3m")


def trend_with_ma_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category with moving average and trend value."""
    series = _series_by(spark, tables_dir, "products", "product_id", "category")
    return forecast.trend_with_ma(series, ["category"])


def demand_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly unit demand of every product from a model of all of them, tested on the last three months."""
    snapshots = inventory.latest_snapshots(read_table(spark, tables_dir, "inventory"))
    return demand.demand_forecast(_stored(snapshots.select("product_id", "month", "sold"),
                                          f"{run_dir(spark, 'monthly_sold')}/monthly_sold"))


# ---- stock ---------------------------------------------------------------

def monthly_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product and month, zero-sale months present."""
    t = read_tables(spark, tables_dir, "sales_raw", "products")
    return inventory.monthly_units_sold(t["sales_raw"], t["products"])


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, "sales_raw", "products", "receipts", "opening_counts")
    units = inventory.monthly_units_sold(t["sales_raw"], t["products"])
    return inventory.inventory_ledger(units, t["receipts"], t["opening_counts"])


def inventory_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly stock ledger built from sales, receipts and opening counts."""
    return _ledger(spark, tables_dir)


def ledger_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger product-months where the zero floor applied."""
    return inventory.ledger_stockouts(_ledger(spark, tables_dir))


def stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the units on hand of each product came in, and the money tied up in them."""
    return inventory.stock_ageing(_ledger(spark, tables_dir), read_table(spark, tables_dir, "products"))


def at_risk_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows below reorder level in the latest month."""
    t = read_tables(spark, tables_dir, "inventory", "products")
    return inventory.at_risk_inventory(t["inventory"], t["products"])


def at_risk_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products below reorder level in the latest month, on their latest snapshots."""
    t = read_tables(spark, tables_dir, "inventory", "products")
    return inventory.at_risk_latest_snapshot(t["inventory"], t["products"])


def reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to order per product for three months' forecast demand and the reorder level, with their cost."""
    t = read_tables(spark, tables_dir, "inventory", "products")
    return planning.reorder_plan(t["inventory"], t["products"])


def sourcing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase plan as orders to the cheapest suppliers, stored."""
    t = read_tables(spark, tables_dir, "inventory", "products", "supplier_offers")
    orders = sourcing.sourcing_plan(planning.reorder_plan(t["inventory"], t["products"]),
                                    sourcing.cost_history(t["supplier_offers"]), t["inventory"], t["products"])
    return _stored(orders, stored_dir(spark, "supplier_orders"))


def missed_purchase_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product's sales cost more than the cheapest supplier charged on the day."""
    t = read_tables(spark, tables_dir, "products", "supplier_offers")
    return sourcing.missed_savings(_clean(spark, tables_dir), t["products"], sourcing.cost_history(t["supplier_offers"]))


def slow_moving_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of cover and money tied up for every product in stock, slowest seller first."""
    t = read_tables(spark, tables_dir, "inventory", "products")
    return planning.slow_moving_stock(t["inventory"], t["products"])


def inventory_ledger_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance, chain and gap issues of the stored stock snapshots."""
    return inventory.inventory_ledger_check(read_table(spark, tables_dir, "inventory"))


def receipts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per month, with unknown products and missing quantities counted."""
    t = read_tables(spark, tables_dir, "receipts", "products")
    return inventory.receipts_audit(t["receipts"], t["products"])


def snapshot_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock snapshots revised after their first load."""
    return inventory.snapshot_revision_audit(read_table(spark, tables_dir, "inventory"))


def ledger_vs_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed ledger closing stock beside the stored snapshots."""
    return inventory.ledger_vs_snapshot(_ledger(spark, tables_dir), read_table(spark, tables_dir, "inventory"))


# ---- dashboard -----------------------------------------------------------

def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline KPIs, from one cleaning pass."""
    t = read_tables(spark, tables_dir, "products", "customers")
    facts = dashboard.line_facts(_clean(spark, tables_dir))
    return dashboard.kpis_from_facts(facts, t["products"], t["customers"])


def dashboard_kpis_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPIs with the active-customer count estimated from a HyperLogLog sketch."""
    t = read_tables(spark, tables_dir, "products", "customers")
    facts = dashboard.line_facts(_clean(spark, tables_dir))
    return dashboard.kpis_from_facts(facts, t["products"], t["customers"], approx_buyers=True)


def kpi_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPIs as labelled display text."""
    return dashboard.kpi_display(dashboard_kpis(spark, tables_dir))


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer segment report under the dashboard sheet's labels and number formats."""
    segment = customer_segment(spark, tables_dir)
    return dashboard.report_table(segment, dashboard.SEGMENT_SHEET)


def summary_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard workbook's five summary sheets, cell by cell, from one cleaning pass."""
    t = read_tables(spark, tables_dir, "sales_raw", "products", "customers")
    clean = export.store_clean(spark, t["sales_raw"], f"{run_dir(spark, 'summary_sheets')}/sales_clean")
    series = reports.monthly_revenue_trend(clean).where(F.col("month").isNotNull())
    return dashboard.summary_sheets(
        reports.revenue_by_category(clean, t["products"]), forecast.trend_with_ma(series),
        forecast.forecast_next(series), reports.customer_segment(clean, t["customers"]),
        reports.city_performance(clean, t["customers"]), reports.ranked_products(clean, t["products"], 10))


def sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 clean rows in a total sort order."""
    return dashboard.sales_sample(_clean(spark, tables_dir), 100)


def category_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category revenue with labels in hundred-thousands."""
    return dashboard.category_chart_series(revenue_by_category(spark, tables_dir))


def supplier_cost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit cost movement of each catalogue item across supplier feeds."""
    return catalog.supplier_cost_changes(read_table(spark, tables_dir, "catalog_feed"))


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier catalogue feeds flattened into numbered product rows, stored as the product table and read back."""
    path = stored_dir(spark, "catalog_products")
    catalog.flatten_catalog(read_table(spark, tables_dir, "catalog_feed")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



# ---- stored tables and end-to-end runs -----------------------------------

def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end analysis run into the shared folder, replacing the last run's files; returns its manifest."""
    return export.export_reports(spark, tables_dir, stored_dir(spark, "export_reports"))


def dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard build into the shared folder, replacing the last run's tables; returns its manifest."""
    return export.dashboard_tables(spark, tables_dir, stored_dir(spark, "dashboard_tables"))


def stock_ledger_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly stock refresh: store the ledger, return the products below reorder level."""
    return ledger.stock_ledger_refresh(spark, tables_dir, stored_dir(spark, "stock_ledger"))


def inventory_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all stock snapshots, one month of ``snapshot_at`` after the other, into a fresh stored table."""
    path = f"{run_dir(spark, 'inventory')}/inventory"
    snapshots = read_table(spark, tables_dir, "inventory")
    taken = month_key("snapshot_at")
    for month in sorted(snapshots.agg(F.collect_set(taken)).first()[0]):
        loads.merge_inventory_snapshots(spark, snapshots.where(taken == month), path)
    return loads.read_inventory_table(spark, path)


def table_create_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table as ``sales_clean`` (dropping any earlier one) and read it back."""
    return named.table_create_as(spark, "default.sales_clean", _clean(spark, tables_dir),
                  stored_dir(spark, "sales_clean"))


# The city report as SQL text over the registered ``sales_clean`` and ``customers``.
CITY_REPORT_SQL = """
SELECT c.city,
       CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue,
       CAST(COUNT(DISTINCT s.transaction_id) AS BIGINT) AS transactions
FROM sales_clean s
JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.city
ORDER BY revenue DESC
"""


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the clean table and customers by name, then run the city report as SQL text."""
    named.table_replace(_clean(spark, tables_dir), "sales_clean")
    named.table_replace(read_table(spark, tables_dir, "customers"), "customers")
    return named.sql_query(spark, CITY_REPORT_SQL)
