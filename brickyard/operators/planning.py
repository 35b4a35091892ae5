"""Purchase planning from the monthly stock snapshots: what to reorder and what does not move.

Both work on each product-month's latest snapshot, so revised and repeated
snapshots change nothing, and both judge products by their row of the
table's latest month. Snapshots are summed per product before they meet the
product master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.dates import add_months_key
from brickyard.operators.forecast import half_even, trend_sums
from brickyard.operators.inventory import latest_snapshots

_EXACT = "decimal(38,0)"


def _in_latest_month(inventory: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The snapshots of the table's latest month, unknown products included when it is sought."""
    return snapshots.where(F.col("month") == inventory.select(F.max("month")).scalar())


def demand_ahead(snapshots: DataFrame, months: int = 3) -> DataFrame:
    """Units each product will sell over its next ``months`` months, by the trend of its monthly sales.

    ``forecast_demand`` adds up the least-squares line at the positions that
    follow the product's rows, is at least 0 and is rounded half to even from
    the exact fraction; months without a row are skipped, and a single month
    continues flat. One row per product.
    """
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    positions = n * months + F.lit(months * (months - 1) // 2).cast(_EXACT)  # n, n + 1, … summed
    line = (sy * sxx - sx * sxy) * months + (n * sxy - sx * sy) * positions
    demand = F.when(n == 1, sy * months).otherwise(half_even(line, n * sxx - sx * sx))
    return trend_sums(snapshots, ["product_id"], "sold").select(
        "product_id", F.greatest(F.lit(0), demand).cast("bigint").alias("forecast_demand"))


def reorder_plan(inventory: DataFrame, products: DataFrame, months: int = 3, reorder_level: int = 120) -> DataFrame:
    """Units to order so that stock covers the coming months' demand and still meets the reorder level.

    Considered are products of the master with a snapshot in the latest
    month. ``order_quantity = reorder_level + forecast_demand − closing_stock``
    and only positive orders are listed; a missing reorder level counts as
    ``reorder_level``. ``order_cost`` is null when the master has no cost.
    """
    snapshots = latest_snapshots(inventory)
    stock = _in_latest_month(inventory, snapshots).select(
        "product_id", "closing_stock",
        F.coalesce("reorder_level", F.lit(reorder_level).cast("bigint")).alias("reorder_level"))
    quantity = F.col("reorder_level") + F.col("forecast_demand") - F.col("closing_stock")
    plan = (stock.join(demand_ahead(snapshots, months), "product_id")
            .withColumn("order_quantity", quantity).where(F.col("order_quantity") > 0)
            .join(products.select("product_id", "product_name", "unit_cost"), "product_id"))
    return plan.select("product_id", "product_name", "closing_stock", "reorder_level", "forecast_demand",
                       "order_quantity",
                       (F.col("order_quantity").cast("decimal(19,0)") * F.col("unit_cost"))
                       .cast("decimal(38,2)").alias("order_cost"))


def slow_moving_stock(inventory: DataFrame, products: DataFrame, months: int = 3) -> DataFrame:
    """Products in stock by how long their stock will last, slowest seller first.

    ``sold_3m`` adds up the sales of the latest ``months`` calendar months
    (a month without a row counts 0). ``months_of_cover`` is the closing stock
    over the mean monthly sale, null for products that sold nothing, which
    come first. ``stock_value`` is at the master's cost, null when it has none.
    """
    snapshots = latest_snapshots(inventory)
    latest = inventory.select(F.max("month")).scalar()
    recent = snapshots.where(F.col("month") > add_months_key(latest, -months))
    now = F.col("month") == latest
    stock = (recent.groupBy("product_id")
             .agg(F.max(F.when(now, F.col("closing_stock"))).alias("closing_stock"), F.sum("sold").alias("sold_3m"))
             .where(F.col("closing_stock") > 0))
    cover = F.when(F.col("sold_3m") != 0, months * F.col("closing_stock") / F.col("sold_3m"))
    return (stock.join(products.select("product_id", "product_name", "category", "unit_cost"), "product_id")
            .select("product_id", "product_name", "category", "closing_stock", "sold_3m",
                    cover.alias("months_of_cover"),
                    (F.col("closing_stock").cast("decimal(19,0)") * F.col("unit_cost"))
                    .cast("decimal(38,2)").alias("stock_value"))
            .orderBy(F.desc_nulls_first("months_of_cover"), "product_id"))
