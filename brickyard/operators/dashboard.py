"""Dashboard tables: headline KPIs, display formatting, samples and chart series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.formatting import FORMATTERS, display, lakh_label
from brickyard.schemas import SALES_COLUMNS


def dashboard_kpis(category_report: DataFrame, segment_report: DataFrame, clean: DataFrame) -> DataFrame:
    """Four headline numbers in one row.

    ``total_revenue`` and the margin are sums of the category report's
    already rounded values; ``gross_margin_ratio`` is a 0-1 fraction, null
    when revenue is 0; ``total_transactions`` counts clean rows whether or not
    they match a master; ``active_customers`` sums the segments' buyer counts.
    The three inputs are stacked and summed in one aggregate, not cross-joined.
    """
    nothing = F.lit(None).cast("bigint")
    parts = (category_report.select(F.col("total_revenue").cast("bigint").alias("rev"),
                                    F.col("gross_margin").cast("bigint").alias("margin"),
                                    nothing.alias("rows"), nothing.alias("buyers"))
             .unionByName(segment_report.select(nothing.alias("rev"), nothing.alias("margin"),
                                                nothing.alias("rows"),
                                                F.col("num_customers").cast("bigint").alias("buyers")))
             .unionByName(clean.agg(nothing.alias("rev"), nothing.alias("margin"),
                                    F.count(F.lit(1)).cast("bigint").alias("rows"),
                                    nothing.alias("buyers"))))
    return _kpi_row(parts)


def line_facts(clean: DataFrame) -> DataFrame:
    """Clean lines summed once per product and once per customer: revenue, margin and line count.

    ``master`` tells which of the two ``key`` names. One scan feeds both
    sums, and each map task passes on one row per product and per customer.
    """
    master = F.when(F.grouping("product_id") == 0, "products").otherwise("customers")
    return (clean.groupingSets([["product_id"], ["customer_id"]], "product_id", "customer_id")
            .agg(master.alias("master"), F.sum("net_revenue").alias("revenue"),
                 F.sum(F.col("net_revenue") - F.col("total_cost")).alias("margin"), F.count(F.lit(1)).alias("lines"))
            .withColumn("key", F.coalesce("product_id", "customer_id")).drop("product_id", "customer_id"))


def kpis_from_facts(facts: DataFrame, products: DataFrame, customers: DataFrame,
                    approx_buyers: bool = False) -> DataFrame:
    """The four KPIs from :func:`line_facts`, with the same values as :func:`dashboard_kpis`.

    Both masters are stacked and joined at key grain, then summed per
    category and per segment. Category totals are rounded before they are
    added up, as the dashboard defines them. ``approx_buyers`` switches the
    buyer count to a HyperLogLog sketch estimate (about 0.4 % relative error).
    """
    known = products.select(F.lit("products").alias("master"), F.col("product_id").alias("key"),
                            F.struct("category").alias("group")).unionByName(
        customers.select(F.lit("customers").alias("master"), F.col("customer_id").alias("key"),
                         F.struct(F.col("customer_type").alias("category")).alias("group")))
    count = F.hll_sketch_estimate(F.hll_sketch_agg("key", 16)) if approx_buyers else F.count_distinct("key")
    groups = (facts.join(known, ["master", "key"], "left").groupBy("master", "group")
              .agg(F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"),
                   F.sum("lines").alias("lines"), count.alias("buyers")))
    product, matched = F.col("master") == "products", F.col("group").isNotNull()
    return _kpi_row(groups.select(
        F.when(product & matched, F.round("revenue", 0)).cast("bigint").alias("rev"),
        F.when(product & matched, F.round("margin", 0)).cast("bigint").alias("margin"),
        F.when(product, F.col("lines")).cast("bigint").alias("rows"),
        F.when(~product & matched, F.col("buyers")).cast("bigint").alias("buyers")))


def _kpi_row(parts: DataFrame) -> DataFrame:
    totals = parts.agg(F.coalesce(F.sum("rev"), F.lit(0)).cast("bigint").alias("total_revenue"),
                       F.coalesce(F.sum("margin"), F.lit(0)).cast("bigint").alias("margin"),
                       F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_transactions"),
                       F.coalesce(F.sum("buyers"), F.lit(0)).cast("bigint").alias("active_customers"))
    return totals.select(
        "total_revenue",
        F.when(F.col("total_revenue") != 0,
               F.col("margin").cast("double") / F.col("total_revenue").cast("double")).alias("gross_margin_ratio"),
        "total_transactions", "active_customers")


# The dashboard's KPI labels and number formats, in display order.
KPI_FORMATS = [
    ("Total Revenue", "total_revenue", "#,##0"),
    ("Gross Margin %", "gross_margin_ratio", "0.0%"),
    ("Total Transactions", "total_transactions", "#,##0"),
    ("Active Customers", "active_customers", "0"),
]


def kpi_display(kpis: DataFrame) -> DataFrame:
    """The KPIs as labelled, formatted text, one row per KPI; a null shows as empty text."""
    cells = F.array(*[F.struct(F.lit(label).alias("kpi"), display(column, fmt).alias("display"))
                      for label, column, fmt in KPI_FORMATS])
    return kpis.select(F.inline(cells))


def report_table(df: DataFrame, columns: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Select report columns under display names, formatting those given a number format.

    ``columns`` holds ``(source column, display name, format or None)``.
    """
    return df.select(*[(display(src, fmt) if fmt else F.col(src)).alias(label)
                       for src, label, fmt in columns])


# The dashboard's summary sheets: (report column, sheet label, number format).
SEGMENT_SHEET = [
    ("customer_type", "Customer Type", None),
    ("num_customers", "Num Customers", None),
    ("revenue", "Revenue", "#,##0"),
    ("avg_revenue_per_customer", "Avg Revenue / Customer", "#,##0"),
]
CATEGORY_SHEET = [
    ("category", "category", None),
    ("total_revenue", "total_revenue", "#,##0"),
    ("gross_margin", "gross_margin", "#,##0"),
    ("margin_pct", "margin_pct", "0.0"),
]
MONTHLY_SHEET = [
    ("month", "Month", None),
    ("revenue", "Revenue", "#,##0"),
    ("moving_avg_3m", "3-Month Moving Avg", "#,##0"),
]
CITY_SHEET = [
    ("city", "City", None),
    ("revenue", "Revenue", "#,##0"),
    ("transactions", "Transactions", None),
]
TOP10_SHEET = [
    ("product_name", "Product Name", None),
    ("category", "Category", None),
    ("units_sold", "Units Sold", None),
    ("revenue", "Revenue", "#,##0"),
]


# Rows of each sheet come in the order of its report; where ties go by text, null comes first.
FORECAST_SHEET = [
    ("month", "Month", None),
    ("forecast_revenue", "Forecast Revenue", "#,##0"),
]


def sheet_cells(report: DataFrame, sheet: str, columns: Sequence[tuple[str, str, str | None]],
                order: Sequence[Column], after: DataFrame | None = None) -> DataFrame:
    """A report as cells: ``sheet``, ``row_no``, ``column_no``, ``label`` and ``value``, a null cell included.

    Rows are numbered from 1 in ``order``, or on from the last row of the
    report ``after``. Reports shown on a sheet have one row per category,
    month, segment or city or are cut to the top ten, so one task numbers them.
    """
    row_no = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    if after is not None:
        row_no = row_no + after.select(F.count(F.lit(1))).scalar()
    cells = F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("column_no"), F.lit(label).alias("label"),
                 (FORMATTERS[fmt](F.col(source)) if fmt else F.col(source).cast("string")).alias("value"))
        for i, (source, label, fmt) in enumerate(columns, 1)])
    # The rows are numbered first: in one select, Spark would number the cells.
    return report.withColumn("_row_no", row_no).select(
        F.lit(sheet).alias("sheet"), F.col("_row_no").alias("row_no"), F.inline(cells))


def summary_sheets(category: DataFrame, monthly: DataFrame, forecast: DataFrame, segment: DataFrame,
                   city: DataFrame, top10: DataFrame) -> DataFrame:
    """The dashboard workbook's five summary sheets, cell by cell; the forecast follows the months on their sheet."""
    def highest(measure: str, *ties: str) -> list[Column]:
        return [F.desc(measure), *[F.asc_nulls_first(c) for c in ties]]

    sheets = [
        sheet_cells(category, "Category_Summary", CATEGORY_SHEET, highest("total_revenue", "category")),
        sheet_cells(monthly, "Monthly_Summary", MONTHLY_SHEET, [F.asc("month")]),
        sheet_cells(forecast, "Monthly_Summary", FORECAST_SHEET, [F.asc("month")], after=monthly),
        sheet_cells(segment, "Customer_Segment", SEGMENT_SHEET, highest("revenue", "customer_type")),
        sheet_cells(city, "City_Summary", CITY_SHEET, highest("revenue", "city")),
        sheet_cells(top10, "Top10_Products", TOP10_SHEET, highest("revenue", "product_id")),
    ]
    return reduce(DataFrame.unionByName, sheets)


def sales_sample(clean: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` clean rows in ascending order of all ten columns, nulls first.

    The ``n`` smallest distinct ids hold at least ``n`` rows, so only lines up to
    the last of them are cleaned and sorted; of all others just the id is read.
    """
    ids = clean.select("transaction_id").distinct().orderBy(F.asc_nulls_first("transaction_id")).limit(n)
    last = ids.select(F.max("transaction_id")).scalar()
    first_lines = clean.where(F.col("transaction_id").isNull() | (F.col("transaction_id") <= last))
    return first_lines.orderBy(*[F.asc_nulls_first(c) for c in SALES_COLUMNS]).limit(n)


def category_chart_series(category_report: DataFrame) -> DataFrame:
    """Category revenue, lowest first, labelled in hundred-thousands for a bar chart."""
    return (category_report.select("category", "total_revenue",
                                   lakh_label("total_revenue").alias("revenue_label"))
            .orderBy(F.asc("total_revenue"), F.asc_nulls_first("category")))
