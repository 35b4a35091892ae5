"""End-to-end runs that store their results: the report export and the dashboard build.

Both clean the raw sales table once and store the clean table as Parquet in
the run's output folder; every report then reads that stored table, so the
one unavoidable shuffle of sales lines (the whole-row de-duplication) runs
once per run, and a lost executor recomputes from the stored table rather
than from the raw export. Each output replaces any earlier copy, so a rerun
after a stop leaves no partial or doubled output.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import schemas
from brickyard.operators import dashboard, forecast, inventory, quality, reports
from brickyard.session import run_dir
from brickyard.sources.csv import csv_scan, csv_sink
from brickyard.sources.tables import read_table, read_tables

# The export's outputs, in the order they are written.
REPORTS = ("revenue_by_category", "monthly_revenue_trend", "top10_products", "customer_segment",
           "at_risk_inventory", "city_performance", "monthly_trend_with_ma", "revenue_forecast_next3")

# Reports whose size is bounded by the domain (categories, months, segments, cities,
# ten products, three forecast months) are written as one file; the at-risk list
# grows with the product master and keeps its partitioning.
GROWING_REPORTS = {"at_risk_inventory"}

ANALYSIS_INPUTS = ("products", "customers", "sales_raw", "inventory")

DASHBOARD_TABLES = ("kpis", "kpi_display", "category_summary", "monthly_summary", "customer_segment",
                    "city_summary", "top10_products", "sales_sample")


def store_clean(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Clean ``raw`` once, store it as Parquet at ``path`` and return the stored table."""
    quality.sales_clean(raw).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.SALES_CLEAN).parquet(path)


def _count_rows(spark: SparkSession, name_col: str, written: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias("row_count"))
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def _run_all(writes: dict[str, Callable[[], DataFrame]], parallel: int) -> dict[str, DataFrame]:
    """Run independent writes as concurrent Spark jobs; return what each wrote, by name.

    The outputs are small and independent, so submitting them together lets
    the scheduler overlap their stages instead of running them one by one.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}


def report_frames(clean: DataFrame, products: DataFrame, customers: DataFrame,
                  stock: DataFrame) -> dict[str, DataFrame]:
    """The eight exported reports over one clean table."""
    series = reports.monthly_revenue_trend(clean).where(F.col("month").isNotNull())
    return {
        "revenue_by_category": reports.revenue_by_category(clean, products),
        "monthly_revenue_trend": reports.monthly_revenue_trend(clean),
        "top10_products": reports.top_products(clean, products, 10),
        "customer_segment": reports.customer_segment(clean, customers),
        "at_risk_inventory": inventory.at_risk_inventory(stock, products),
        "city_performance": reports.city_performance(clean, customers),
        "monthly_trend_with_ma": forecast.trend_with_ma(series),
        "revenue_forecast_next3": forecast.forecast_next(series),
    }


# What a control total adds up; the other reports have a column ``revenue``.
CONTROL_COLUMNS = {"revenue_by_category": "total_revenue", "at_risk_inventory": "closing_stock",
                   "revenue_forecast_next3": "forecast_revenue"}


def write_reports(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                  parallel: int = 4) -> dict[str, DataFrame]:
    """Audit and clean the raw sales once, then write the eight reports as headed CSV, each replacing its last copy.

    ``audit_summary`` and ``sales_clean`` (Parquet) lie beside the reports
    under ``out_dir``; each report is one folder of headed CSV (a single file
    for the reports bounded by the domain), written with its header even
    when it has no rows. Returns the written reports, read back from their files.
    """
    def writer(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            path = f"{out_dir}/{name}"
            csv_sink(df, path, single_file=name not in GROWING_REPORTS)
            return csv_scan(spark, path, df.schema, multi_line=True)
        return write

    first = _run_all({"audit_summary": writer("audit_summary", quality.audit_summary(tables["sales_raw"])),
                      "sales_clean": lambda: store_clean(spark, tables["sales_raw"], f"{out_dir}/sales_clean")}, 2)
    frames = report_frames(first["sales_clean"], tables["products"], tables["customers"], tables["inventory"])
    return _run_all({name: writer(name, frames[name]) for name in REPORTS}, parallel)


def export_reports(spark: SparkSession, tables_dir: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """Write the eight reports over a folder of Parquet tables; returns ``(report, row_count)``, counted from the files."""
    tables = read_tables(spark, tables_dir, *ANALYSIS_INPUTS)
    return _count_rows(spark, "report", write_reports(spark, tables, out_dir, parallel))


def analysis_from_csv(spark: SparkSession, csv_dir: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """The whole analysis from CSV exports: masters, sales and stock in, eight reports and their control totals out.

    ``csv_dir`` has a headed CSV file or folder of files per input, named like
    the table. All four are first read in full into typed working copies, so
    a wrong header or value stops the run before any earlier output is
    touched. Returns ``report``, ``row_count`` and ``control_total``, a sum
    over the written rows that shows at a glance whether two runs agree.
    """
    typed = run_dir(spark, "csv_inputs")

    def convert(name: str) -> Callable[[], DataFrame]:
        def read() -> DataFrame:
            rows = csv_scan(spark, f"{csv_dir}/{name}", schemas.TABLES[name], multi_line=True)
            rows.write.parquet(f"{typed}/{name}.parquet")
            return read_table(spark, typed, name)
        return read

    tables = _run_all({name: convert(name) for name in ANALYSIS_INPUTS}, parallel)
    written = write_reports(spark, tables, out_dir, parallel)
    totals = [df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                     F.coalesce(F.sum(CONTROL_COLUMNS.get(name, "revenue")), F.lit(0)).cast("bigint")
                     .alias("control_total"))
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, totals)


def dashboard_frames(clean: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The eight dashboard tables over one clean table."""
    category = reports.revenue_by_category(clean, products)
    segment = reports.customer_segment(clean, customers)
    kpis = dashboard.kpis_from_facts(dashboard.line_facts(clean), products, customers)
    series = reports.monthly_revenue_trend(clean).where(F.col("month").isNotNull())
    monthly = forecast.actual_and_forecast(forecast.trend_with_ma(series),
                                           forecast.forecast_next(series))
    return {
        "kpis": kpis,
        "kpi_display": dashboard.kpi_display(kpis),
        "category_summary": category,
        "monthly_summary": monthly,
        "customer_segment": dashboard.report_table(segment, dashboard.SEGMENT_SHEET),
        "city_summary": reports.city_performance(clean, customers),
        "top10_products": reports.top_products(clean, products, 10),
        "sales_sample": dashboard.sales_sample(clean, 100),
    }


def dashboard_tables(spark: SparkSession, tables_dir: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """Build the dashboard's eight tables as Parquet under ``out_dir``, each replacing the last.

    One cleaning pass feeds every table. Returns ``(table_name, row_count)``
    counted from the stored tables.
    """
    t = read_tables(spark, tables_dir, "products", "customers", "sales_raw")
    clean = store_clean(spark, t["sales_raw"], f"{out_dir}/sales_clean")

    def writer(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        def write() -> DataFrame:
            path = f"{out_dir}/{name}"
            df.coalesce(1).write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)
        return write

    frames = dashboard_frames(clean, t["products"], t["customers"])
    written = _run_all({name: writer(name, df) for name, df in frames.items()}, parallel)
    return _count_rows(spark, "table_name", {name: written[name] for name in DASHBOARD_TABLES})
