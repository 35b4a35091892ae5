"""Business reports over the clean sales table.

Every report sums exact decimals and rounds half away from zero only after
summing. Reports that join a master first aggregate the sales lines to the
master's key (product or customer, optionally with the month): partial
aggregation happens map-side, so a product holding a tenth of all lines
reaches the shuffle as one row per map task, and the join then runs at key
grain. Spark picks a broadcast for the master only when its measured size is
under the broadcast threshold, and a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.dates import month_key, season, season_factor


def rounded(col) -> F.Column:
    """Half away from zero to whole units, as ``bigint``."""
    return F.round(col, 0).cast("bigint")


def rounded_ratio(numerator: F.Column, denominator: F.Column, digits: int = 0) -> F.Column:
    """Numerator by denominator, half away from zero to ``digits`` decimals, null for a zero denominator.

    A decimal quotient is itself rounded, and rounding it again can tip a value
    just under a half. Here the quotient is taken from whole numbers instead:
    twice the numerator plus the denominator, less the remainder, divides evenly.
    """
    exact = "decimal(30,2)"
    top, bottom = F.abs(numerator.cast(exact)), F.abs(denominator.cast(exact))
    doubled = top * F.lit(2 * 10 ** digits).cast("decimal(5,0)") + bottom
    twice = F.nullif(bottom * F.lit(2).cast("decimal(1,0)"), F.lit(0))
    whole = ((doubled - doubled % twice) / twice).cast("decimal(30,0)")
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return whole * sign / F.lit(10 ** digits) if digits else whole * sign


def margin_percent(margin: F.Column, revenue: F.Column) -> F.Column:
    """Margin in percent of revenue to one decimal, as ``double``."""
    return rounded_ratio(margin * 100, revenue, 1).cast("double")


def revenue_by_category(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, gross margin and margin percent per product category, highest revenue first.

    Cost comes from the sales line, never from the product master. Lines of
    unknown products drop with the inner join. ``margin_pct`` is on a 0-100
    scale from the unrounded sums, null when revenue sums to zero.
    """
    per_product = clean.groupBy("product_id").agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum(F.col("net_revenue") - F.col("total_cost")).alias("margin"))
    by_category = (per_product.join(products.select("product_id", "category"), "product_id")
                   .groupBy("category")
                   .agg(F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")))
    return (by_category.select(
        "category",
        rounded(F.col("revenue")).alias("total_revenue"),
        rounded(F.col("margin")).alias("gross_margin"),
        margin_percent(F.col("margin"), F.col("revenue")).alias("margin_pct"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("category")))


def monthly_revenue_trend(clean: DataFrame) -> DataFrame:
    """Rounded revenue per calendar month, oldest first.

    No join, so lines of unknown products or customers count. Lines with a
    null date form one row with a null month.
    """
    return (clean.groupBy(month_key("date").alias("month"))
            .agg(rounded(F.sum("net_revenue")).alias("revenue"))
            .orderBy(F.asc_nulls_first("month")))


def top_products(clean: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest rounded revenue, with units sold.

    Grouped by product id, so products sharing a name stay separate; ties
    break on product id. The sort and limit run as a distributed top-k.
    """
    return ranked_products(clean, products, n).select("product_name", "category", "units_sold", "revenue")


def ranked_products(clean: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """The rows of :func:`top_products` with their product ids."""
    per_product = clean.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("net_revenue").alias("revenue"))
    ranked = (per_product.join(products.select("product_id", "product_name", "category"), "product_id")
              .select("product_id", "product_name", "category",
                      F.col("units_sold").cast("bigint").alias("units_sold"),
                      rounded(F.col("revenue")).alias("revenue")))
    return ranked.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)


def customer_segment(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue and revenue per buyer for each customer segment, highest revenue first.

    ``num_customers`` counts buyers with clean lines, not listed customers.
    Lines are summed per customer first; since customer ids are unique in the
    master, counting the joined rows counts distinct buyers exactly.
    """
    per_customer = clean.groupBy("customer_id").agg(F.sum("net_revenue").alias("revenue"))
    by_segment = (per_customer.join(customers.select("customer_id", "customer_type"), "customer_id")
                  .groupBy("customer_type")
                  .agg(F.count_distinct("customer_id").alias("num_customers"),
                       F.sum("revenue").alias("revenue")))
    return (by_segment.select(
        "customer_type",
        F.col("num_customers").cast("bigint").alias("num_customers"),
        rounded(F.col("revenue")).alias("revenue"),
        rounded_ratio(F.col("revenue"), F.col("num_customers")).cast("bigint").alias("avg_revenue_per_customer"))
        .orderBy(F.desc("revenue"), F.asc_nulls_first("customer_type")))


def city_performance(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct transaction ids per customer city, highest revenue first.

    The distinct count is planned by Spark as a (city, id) aggregate followed
    by a per-city one, both with map-side partial steps.
    """
    joined = clean.select("customer_id", "transaction_id", "net_revenue").join(
        customers.select("customer_id", "city"), "customer_id")
    return (joined.groupBy("city")
            .agg(rounded(F.sum("net_revenue")).alias("revenue"),
                 F.count_distinct("transaction_id").cast("bigint").alias("transactions"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("city")))


def approx_distinct(col: str, lg_config_k: int = 16) -> F.Column:
    """Estimated distinct count of ``col`` from a HyperLogLog sketch (about 0.4 % error at 16)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("bigint")


def approx_segment_buyers(clean: DataFrame, customers: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Segments with exact revenue and an estimated buyer count (HyperLogLog sketch).

    Lines are first summed per customer, so the join with the master is at
    customer grain; each segment then keeps one sketch of its buyers.
    """
    per_customer = clean.groupBy("customer_id").agg(F.sum("net_revenue").alias("revenue"))
    joined = per_customer.join(customers.select("customer_id", "customer_type"), "customer_id")
    return (joined.groupBy("customer_type")
            .agg(approx_distinct("customer_id", lg_config_k).alias("num_customers"),
                 rounded(F.sum("revenue")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("customer_type")))


def approx_city_transactions(clean: DataFrame, customers: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """City performance with exact revenue and an estimated distinct transaction count.

    Each customer's transaction ids are folded into a HyperLogLog sketch
    (map-side partial aggregation absorbs a customer with a large share of
    all lines), the sketches meet the master at customer grain, and each
    city unions its customers' sketches. No sales line is joined. With
    ``lg_config_k`` 16 the relative standard error is about 0.4 %.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.hll_sketch_agg("transaction_id", lg_config_k).alias("ids"),
        F.sum("net_revenue").alias("revenue"))
    joined = per_customer.join(customers.select("customer_id", "city"), "customer_id")
    return (joined.groupBy("city")
            .agg(rounded(F.sum("revenue")).alias("revenue"),
                 F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("bigint").alias("transactions"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("city")))


def margin_by_product(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, gross margin and margin percent per product, lowest margin percent first.

    Finds the low-margin lines inside a category. Cost comes from the sales
    line; lines are summed per product before the join.
    """
    per_product = clean.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("net_revenue").alias("revenue"),
        F.sum(F.col("net_revenue") - F.col("total_cost")).alias("margin"))
    joined = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    return (joined.select(
        "product_id", "product_name", "category", F.col("units").cast("bigint").alias("units_sold"),
        rounded(F.col("revenue")).alias("revenue"), rounded(F.col("margin")).alias("gross_margin"),
        margin_percent(F.col("margin"), F.col("revenue")).alias("margin_pct"))
        .orderBy(F.asc_nulls_last("margin_pct"), "product_id"))


def price_drift_audit(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines charged a unit price other than the product's current list price.

    One row per product and sale month with such lines: the number of lines,
    their units, and ``price_gap`` = Σ (list price − charged price) × quantity,
    exact in cents (positive when customers paid less than list). Lines are
    first summed per (product, month, charged price), so the join sees at most
    a few rows per product and month.
    """
    per_price = (clean.groupBy("product_id", month_key("date").alias("month"), "unit_price")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    listed = products.select("product_id", F.col("unit_price").alias("list_price"))
    drifted = (per_price.join(listed, "product_id")
               .where(F.col("unit_price") != F.col("list_price")))
    return (drifted.groupBy("product_id", "month")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                 F.sum((F.col("list_price") - F.col("unit_price")) * F.col("units"))
                 .cast("decimal(38,2)").alias("price_gap")))


def monthly_revenue_by(clean: DataFrame, master: DataFrame, key: str, group: str,
                       drop_null_months: bool = False) -> DataFrame:
    """Rounded revenue per ``group`` of a master and calendar month.

    Lines are summed per (key, month) before the join, so the join carries
    at most one row per key and month.
    """
    lines = clean.withColumn("month", month_key("date"))
    if drop_null_months:
        lines = lines.where(F.col("month").isNotNull())
    per_key = lines.groupBy(key, "month").agg(F.sum("net_revenue").alias("revenue"))
    return (per_key.join(master.select(key, group), key)
            .groupBy(group, "month")
            .agg(rounded(F.sum("revenue")).alias("revenue")))


def monthly_revenue_by_line_key(clean: DataFrame, key: str) -> DataFrame:
    """Rounded revenue per value of a sales-line column and month, null dates dropped."""
    return (clean.where(F.col("date").isNotNull())
            .groupBy(key, month_key("date").alias("month"))
            .agg(rounded(F.sum("net_revenue")).alias("revenue")))


def revenue_by_season(clean: DataFrame) -> DataFrame:
    """Clean revenue per demand season, with the number of months that have lines.

    Lines are summed per month first (a few dozen rows), then each month
    takes its season.
    """
    per_month = (clean.where(F.col("date").isNotNull())
                 .groupBy(F.trunc("date", "month").alias("month_start"))
                 .agg(F.sum("net_revenue").alias("revenue")))
    return (per_month.groupBy(season("month_start").alias("season"),
                              season_factor("month_start").alias("factor"))
            .agg(rounded(F.sum("revenue")).alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("months"))
            .select("season", F.col("factor").cast("double").alias("factor"), "revenue", "months"))
