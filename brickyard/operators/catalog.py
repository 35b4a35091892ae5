"""Supplier catalogue feeds flattened into a product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.formatting import format_id
from brickyard.operators.ordering import exclusive_prefix_sum


def flatten_catalog(feeds: DataFrame, id_prefix: str = "P", id_width: int = 6) -> DataFrame:
    """One product row per catalogue item, numbered in feed order.

    Items are numbered 1, 2, … across all feeds taken by ``received_at``,
    then ``feed_id``, then position in the list; null and empty lists give no
    rows. The number becomes ``P`` and six zero-padded digits, wider past
    999999. Each feed's first number is a distributed prefix sum of list
    sizes, so the numbering never funnels items through one task.
    """
    sized = feeds.withColumn("_n", F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("bigint"))
    based = exclusive_prefix_sum(sized.select("received_at", "feed_id", "_n"),
                                 ["received_at", "feed_id"], "_n", "_base")
    items = (sized.join(based.select("feed_id", "_base"), "feed_id")
             .select("category", "_base", F.posexplode("items").alias("_pos", "_item")))
    return items.select(
        format_id(id_prefix, F.col("_base") + F.col("_pos") + 1, id_width).alias("product_id"),
        F.col("_item.item_name").alias("product_name"),
        "category",
        F.col("_item.unit_cost").alias("unit_cost"),
        F.col("_item.unit_price").alias("unit_price"))


def supplier_cost_changes(feeds: DataFrame) -> DataFrame:
    """How each catalogue item's unit cost moves across supplier feeds.

    One row per (category, item name) with at least one costed entry:
    ``entries`` (costed list elements), ``first_cost`` and ``latest_cost`` (by
    ``received_at``, then ``feed_id``, then position), ``min_cost``,
    ``max_cost`` and ``cost_change = latest − first``. Entries with a null name
    or cost are left out. Built from aggregates, not a window per name, so a
    name repeated in a large share of all feeds is combined map-side instead
    of landing in one task.
    """
    items = (feeds.select("category", "received_at", "feed_id", F.posexplode("items").alias("pos", "item"))
             .select("category", F.col("item.item_name").alias("item_name"),
                     F.struct("received_at", "feed_id", "pos", F.col("item.unit_cost").alias("cost")).alias("at"),
                     F.col("item.unit_cost").alias("cost"))
             .where(F.col("item_name").isNotNull() & F.col("cost").isNotNull()))
    per_item = items.groupBy("category", "item_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.min("at").alias("_first"), F.max("at").alias("_last"),
        F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"))
    return per_item.select(
        "category", "item_name", "entries", F.col("_first.cost").alias("first_cost"),
        F.col("_last.cost").alias("latest_cost"), "min_cost", "max_cost",
        (F.col("_last.cost") - F.col("_first.cost")).alias("cost_change"))
