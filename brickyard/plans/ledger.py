"""The monthly stock refresh: build, store and act on the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.operators import inventory
from brickyard.sources.tables import read_tables

LEDGER = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("month", T.StringType())]
                      + [T.StructField(c, T.LongType()) for c in
                         ("opening_stock", "procured", "sold", "closing_stock", "reorder_level")])


def stock_ledger_refresh(spark: SparkSession, tables_dir: str, table_path: str,
                         reorder_level: int = 120) -> DataFrame:
    """Build the ledger from sales, receipts and opening counts, store it, list products at risk.

    The stored ledger (Parquet, partitioned by month) replaces any earlier
    one. The at-risk list is read from the stored table: every product of
    its latest month with closing stock strictly below the reorder level,
    lowest stock first, ties by product id.
    """
    t = read_tables(spark, tables_dir, "sales_raw", "products", "receipts", "opening_counts")
    units = inventory.monthly_units_sold(t["sales_raw"], t["products"])
    ledger = inventory.inventory_ledger(units, t["receipts"], t["opening_counts"], reorder_level)
    ledger.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(
        table_path)
    stored = spark.read.schema(LEDGER).parquet(table_path)
    latest = stored.select(F.max("month")).scalar()
    at_risk = stored.where((F.col("month") == latest) & (F.col("closing_stock") < F.col("reorder_level")))
    return (at_risk.join(t["products"].select("product_id", "product_name", "category"), "product_id")
            .orderBy("closing_stock", "product_id")
            .select("product_id", "product_name", "category", "month", "closing_stock", "reorder_level"))
