"""Stored totals for exploring sales, and what drives their change from year to year."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.dates import add_months_key, month_key
from brickyard.operators.reports import rounded_ratio

SALE, BUYER = ("month", "category"), ("customer_type", "city")
DIMENSIONS = SALE + BUYER
_AMOUNT = "decimal(38,2)"


def cube_lines(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean lines of known products and customers with the four dimensions and what the totals need."""
    return (clean.join(products.select("product_id", "category"), "product_id")
            .join(customers.select("customer_id", "customer_type", "city"), "customer_id")
            .select(month_key("date").alias("month"), *DIMENSIONS[1:], "transaction_id", "customer_id", "net_revenue",
                    (F.col("net_revenue") - F.col("total_cost")).alias("margin")))


def _different(lines: DataFrame, key: str, name: str) -> list[DataFrame]:
    """Parts that add up to the number of different ids in each group of each set of dimensions."""
    group, buyer = F.struct(*DIMENSIONS), F.struct(*BUYER)
    span = lines.groupBy(key).agg(F.min(group).alias("low"), F.max(group).alias("high"),
                                  F.min(buyer).alias("buyer"), F.max(buyer).alias("last_buyer"))
    single, settled = F.col("low").eqNullSafe(F.col("high")), F.col("buyer").eqNullSafe(F.col("last_buyer"))
    outside = F.grouping_id().alias("outside")
    once = span.where(single).groupBy("low").agg(F.count(F.lit(1)).alias("ids")).select("low.*", "ids")
    # Ids of one segment and city are told apart for the sets of the other dimensions only; those counts add up.
    moving = lines.join(span.where(~single & settled).select(key), key, "left_semi").select(*DIMENSIONS, key).distinct()
    sets = [[*part, *BUYER, key] for size in range(len(SALE) + 1) for part in combinations(SALE, size)]
    counts = (moving.groupingSets(sets, *DIMENSIONS, key).agg(F.grouping_id().alias("_set"))
              .groupBy("_set", *DIMENSIONS).agg(F.count(F.lit(1)).alias("ids")))
    # The key is the last bit of a set's number and always inside.
    added = (counts.groupingSets([["_set", *SALE, *part] for size in range(len(BUYER) + 1)
                                  for part in combinations(BUYER, size)], "_set", *DIMENSIONS)
             .agg((F.shiftright("_set", 1) + F.grouping_id()).alias("outside"), F.sum("ids").alias(name)).drop("_set"))
    rest = lines.join(span.where(~settled).select(key), key, "left_semi").select(*DIMENSIONS, key).distinct()
    return [once.cube(*DIMENSIONS).agg(outside, F.sum("ids").alias(name)), added,
            rest.cube(*DIMENSIONS).agg(outside, F.count_distinct(key).alias(name))]


def sales_cube(lines: DataFrame) -> DataFrame:
    """Revenue, margin, transactions and customers for each of the 16 sets of dimensions and each of their values.

    ``lines`` are :func:`cube_lines`, read several times, so store them
    first. Amounts are added up to the full set before the other sets are
    built from it. Different ids can't be added up, unless an id occurs in one
    group of the full set only: then it counts once in every set. Nearly all
    transactions are such. An id of one segment and city, like a customer, is
    told apart per set of month and category, 4 instead of 16. Only the few
    ids left are multiplied by the number of all sets.
    """
    amounts = lines.groupBy(*DIMENSIONS).agg(F.sum("net_revenue").alias("revenue"), F.sum("margin").alias("gross_margin"))
    parts = [amounts.cube(*DIMENSIONS).agg(F.grouping_id().alias("outside"), F.sum("revenue").alias("revenue"),
                                           F.sum("gross_margin").alias("gross_margin"))]
    for key, name in (("transaction_id", "transactions"), ("customer_id", "customers")):
        parts += _different(lines, key, name)
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    # A set's number has a bit for each dimension outside it, the last dimension's the lowest.
    width = len(DIMENSIONS)
    names = {sum(1 << (width - 1 - i) for i in range(width) if i not in inside): ",".join(DIMENSIONS[i] for i in inside)
             for size in range(width + 1) for inside in combinations(range(width), size)}
    grouped_by = F.get(F.array(*[F.lit(names[i]) for i in range(1 << width)]), F.col("outside").cast("int"))
    return (every.groupBy("outside", *DIMENSIONS)
            .agg(*[F.sum(c).cast(_AMOUNT).alias(c) for c in ("revenue", "gross_margin")],
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("transactions", "customers")])
            .select(grouped_by.alias("grouped_by"), *DIMENSIONS, "revenue", "gross_margin", "transactions", "customers"))


def revenue_bridge(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue change against the same month a year earlier, by volume, price, new and dropped products.

    Lines are added up per product and month. Each sum then counts twice, as
    this year's in its own month and as last year's in the month a year on,
    so that one more aggregation brings both together without a join. A
    product's volume effect is its change in units at last year's revenue per
    unit, rounded once; the price effect is the rest.
    """
    sold = (clean.where(F.col("date").isNotNull()).groupBy("product_id", month_key("date").alias("month"))
            .agg(F.sum("quantity").alias("q"), F.sum("net_revenue").alias("r"))
            .join(products.select("product_id", "category"), "product_id"))
    bounds = sold.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    roles = F.explode(F.array(F.struct(F.col("month").alias("month"), F.lit(False).alias("before")),
                              F.struct(add_months_key(F.col("month"), 12).alias("month"), F.lit(True).alias("before"))))
    compared = (sold.withColumn("role", roles)
                .where((F.col("role.month") >= add_months_key(bounds["first"], 12))
                       & (F.col("role.month") <= bounds["last"])))
    at = lambda c, before: F.sum(F.when(F.col("role.before") == before, F.col(c)))
    both = compared.groupBy("product_id", "category", F.col("role.month").alias("month")).agg(
        at("q", False).alias("q"), at("r", False).alias("r"), at("q", True).alias("q0"), at("r", True).alias("r0"))
    same = F.col("q").isNotNull() & F.col("q0").isNotNull()
    more = (F.col("q") - F.col("q0")).cast("decimal(15,0)") * F.col("r0").cast("decimal(22,2)")
    volume = F.when(same, rounded_ratio(more, F.col("q0"), 2).cast("decimal(30,2)"))
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(_AMOUNT)
    return (both.withColumn("volume", volume).groupBy("month", "category").agg(
        amount("r0").alias("revenue_before"), amount("r").alias("revenue"), amount("volume").alias("volume"),
        amount(F.when(same, F.col("r") - F.col("r0") - F.col("volume"))).alias("price"),
        amount(F.when(F.col("q0").isNull(), F.col("r"))).alias("new_products"),
        amount(F.when(F.col("q").isNull(), -F.col("r0"))).alias("dropped_products")))
