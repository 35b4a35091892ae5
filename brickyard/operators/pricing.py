"""Pricing of sales lines from the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.schemas import MONEY, SALES_COLUMNS


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price lines from the product master's list price and cost.

    ``net_revenue = unit_price × quantity × (1 − discount_pct / 100)`` and
    ``total_cost = unit_cost × quantity``, each rounded half away from zero to
    cents from exact decimals. Lines of unknown products drop; copies stay. A
    null quantity, discount or cost makes what it enters null. This join is
    at line grain by nature; Spark broadcasts the master when it is small and
    otherwise sort-merges, splitting a hot product's partition under AQE.
    """
    master = products.select("product_id", F.col("unit_price").alias("_price"),
                             F.col("unit_cost").alias("_cost"))
    qty = F.col("quantity").cast("decimal(20,0)")
    gross = F.col("_price") * qty
    net = gross * (F.lit(100) - F.col("discount_pct")) / F.lit(100)
    priced = lines.join(master, "product_id").select(
        "transaction_id", "date", "product_id", "customer_id", "quantity",
        F.col("_price").alias("unit_price"), "discount_pct",
        F.round(net, 2).cast(MONEY).alias("net_revenue"),
        F.col("_cost").alias("unit_cost"),
        F.round(F.col("_cost") * qty, 2).cast(MONEY).alias("total_cost"))
    return priced.select(*SALES_COLUMNS)
