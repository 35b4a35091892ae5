"""Which products earn the revenue, and which are bought together."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.ordering import running_sums

def abc_classes(clean: DataFrame, products: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """All products ranked by revenue and classed by their place in cumulative revenue.

    One row per product of the master, sold or not. A product is in class A
    while the products ranked before it hold less than ``a_share`` percent of
    all revenue, in B while they hold less than ``b_share`` percent, else in
    C; without revenue above 0 every product is in C. Equal revenue ranks by
    product id. Ranks and cumulative sums come from a range-partitioned
    prefix sum, so no task sorts all products.
    """
    sold = clean.groupBy("product_id").agg(F.sum("net_revenue").alias("revenue"))
    money = "decimal(28,2)"
    all_products = (products.select("product_id").join(sold, "product_id", "left")
                    .select("product_id", F.coalesce("revenue", F.lit(0)).cast(money).alias("revenue"),
                            F.lit(1).cast("bigint").alias("one"))
                    .withColumn("descending", -F.col("revenue")))
    ranked = running_sums(all_products, ["descending", "product_id"], ["revenue", "one"])
    before, total = F.col("before_revenue"), F.col("total_revenue")
    share = F.when(total != 0, (before + F.col("revenue")).cast("double") / total.cast("double"))
    top = before.cast("decimal(35,2)") * 100
    return ranked.select(
        "product_id", "revenue", (F.col("before_one") + 1).cast("bigint").alias("revenue_rank"),
        share.alias("cumulative_share"),
        F.when(total <= 0, "C").when(top < total * a_share, "A").when(top < total * b_share, "B")
        .otherwise("C").alias("abc_class"))


def _pair_counter(width: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts the customers of a block who bought both, for each product of its left side and each of its right side."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        customer = pd.factorize(rows["customer_id"])[0]
        tile, place = rows["tile"].to_numpy(), rows["place"].to_numpy()

        def bought(side: int) -> np.ndarray:
            own = tile == side
            matrix = np.zeros((customer.max() + 1, width), np.float32)
            matrix[customer[own], place[own]] = 1
            return matrix

        left, right = int(rows["left"].iloc[0]), int(rows["right"].iloc[0])
        both = bought(left).T @ bought(right)  # whole numbers far below 2^24, so exact in single precision
        a, b = np.nonzero(np.triu(both, 1) if left == right else both)
        return pd.DataFrame({"a": a + left * width, "b": b + right * width,
                             "customers_both": both[a, b].astype(np.int64)})
    return count


def cross_sell_pairs(baskets: DataFrame, min_share: float = 0.005, block_products: int = 1024,
                     block_customers: int = 8192) -> DataFrame:
    """Product pairs that the same customers buy more often than chance suggests.

    ``baskets`` holds each (customer_id, product_id) once; store it first, as
    it is read several times. A pair comes out if at least ``min_share`` of
    all buyers bought both and ``lift``, the share of buyers of both over the
    product of the two single shares, is above 1 (compared exactly).

    Only products that ``min_share`` of the buyers bought can be in such a
    pair, and there are at most 1 / ``min_share`` times as many of those as
    an average customer buys, however many products and customers there are.
    Their pairs are counted in blocks of customers and products as a product
    of two 0/1 matrices. So a customer who buys everything is one matrix row
    in each block rather than all pairs of products in one task, and what is
    shuffled is one count per pair and block. With the default block sizes
    the two matrices take 32 MB each.
    """
    spark = baskets.sparkSession
    buyers = baskets.select(F.count_distinct("customer_id")).first()[0]
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    least = F.col("customers") >= F.lit(min_share).cast("decimal(10,6)") * F.lit(buyers).cast("decimal(20,0)")
    frequent = per_product.where(least).withColumn(
        "number", (F.row_number().over(Window.orderBy("product_id")) - 1).cast("bigint")).checkpoint()
    tiles = ceil(frequent.count() / block_products)
    if not tiles:
        return spark.createDataFrame([], "product_a string, product_b string, customers_both bigint, "
                                         "customers_a bigint, customers_b bigint, lift double")
    tile = F.floor(F.col("number") / block_products).cast("int")
    bought = (baskets.join(frequent.select("product_id", "number"), "product_id")
              .select("customer_id", (F.col("number") % block_products).cast("int").alias("place"), tile.alias("tile"),
                      F.pmod(F.xxhash64("customer_id"), F.lit(ceil(buyers / block_customers))).alias("block"),
                      F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
              .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}))
    both = (bought.groupBy("block", "left", "right")
            .applyInPandas(_pair_counter(block_products), "a bigint, b bigint, customers_both bigint")
            .groupBy("a", "b").agg(F.sum("customers_both").alias("customers_both")))

    def named(side: str) -> DataFrame:
        return frequent.select(F.col("number").alias(side), F.col("product_id").alias(f"product_{side}"),
                               F.col("customers").alias(f"customers_{side}"))

    exact = "decimal(19,0)"
    together = F.col("customers_both").cast(exact) * F.lit(buyers).cast(exact)
    by_chance = F.col("customers_a").cast(exact) * F.col("customers_b").cast(exact)
    enough = F.col("customers_both") >= F.lit(min_share).cast("decimal(10,6)") * F.lit(buyers).cast("decimal(20,0)")
    return (both.where(enough).join(named("a"), "a").join(named("b"), "b").where(together > by_chance)
            .select("product_a", "product_b", "customers_both", "customers_a", "customers_b",
                    (together.cast("double") / by_chance.cast("double")).alias("lift")))
