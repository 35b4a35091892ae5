"""Declared schemas of the distributor's input tables.

Every reader in the library passes one of these instead of inferring types:
inference reads a ``YYYY-MM`` month key as a timestamp and money as doubles.
Money is ``decimal(18,2)`` so that sums are exact and do not depend on how
rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("unit_price", MONEY),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("city", T.StringType()),
])

SALES_RAW = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", PERCENT),
    T.StructField("net_revenue", MONEY),
    T.StructField("unit_cost", MONEY),
    T.StructField("total_cost", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

# The ten columns of a sales line; the clean table keeps exactly these.
SALES_COLUMNS = [f.name for f in SALES_RAW.fields if f.name != "loaded_at"]
SALES_CLEAN = T.StructType([f for f in SALES_RAW.fields if f.name != "loaded_at"])

INVENTORY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("opening_stock", T.LongType()),
    T.StructField("procured", T.LongType()),
    T.StructField("sold", T.LongType()),
    T.StructField("closing_stock", T.LongType()),
    T.StructField("reorder_level", T.LongType()),
    T.StructField("snapshot_at", T.TimestampType()),
])
INVENTORY_COLUMNS = [f.name for f in INVENTORY.fields]

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("quantity", T.LongType()),
])

OPENING_COUNTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("initial_stock", T.LongType()),
    T.StructField("counted_on", T.DateType()),
])

CATALOG_ITEM = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("unit_price", MONEY),
])

CATALOG_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(CATALOG_ITEM)),
])

SUPPLIER_OFFERS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("valid_from", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_raw": SALES_RAW,
    "inventory": INVENTORY,
    "receipts": RECEIPTS,
    "opening_counts": OPENING_COUNTS,
    "catalog_feed": CATALOG_FEED,
    "supplier_offers": SUPPLIER_OFFERS,
}

# The ledger's output columns, shared by the computed ledger and stored snapshots.
LEDGER_COLUMNS = ["product_id", "month", "opening_stock", "procured", "sold",
                  "closing_stock", "reorder_level"]
