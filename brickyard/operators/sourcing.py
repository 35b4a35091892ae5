"""What suppliers charge and when, and what that means for purchases.

Price lists name a cost from a first day on and may arrive late or be
corrected. From them follows one history of periods per supplier and product,
which never overlap, and from the history whom to order from and what was paid
too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import add_months_key, month_start

PAIR = ("supplier_id", "product_id")
_AMOUNT = "decimal(38,2)"


def standing_offers(offers: DataFrame) -> DataFrame:
    """The offer that counts for each supplier, product and first day: the last one received, then the highest id."""
    others = ("received_at", "offer_id", "unit_cost")
    return (offers.groupBy(*PAIR, "valid_from").agg(F.max(F.struct(*others)).alias("_last"))
            .select(*PAIR, "valid_from", *[F.col(f"_last.{c}").alias(c) for c in others]))


def cost_history(offers: DataFrame) -> DataFrame:
    """Periods of equal cost per supplier and product: ``valid_from``, ``valid_to`` (null without end), ``unit_cost``.

    A cost holds until the pair's next offer. One without a cost ends the
    offer, which leaves a gap; one at the same cost changes nothing. Offers
    are first reduced to one per pair and day, so a pair's window is bounded
    by the calendar, however often its price list was sent.
    """
    own = Window.partitionBy(*PAIR).orderBy("valid_from")
    changes = (standing_offers(offers).withColumn("_before", F.lag("unit_cost").over(own))
               .where(~F.col("unit_cost").eqNullSafe(F.col("_before"))))
    return (changes.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(own), 1))
            .where(F.col("unit_cost").isNotNull()).select(*PAIR, "valid_from", "valid_to", "unit_cost"))


def _holds_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))


def sourcing_plan(reorders: DataFrame, history: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """The cheapest supplier for every product to reorder, with the order's cost and its saving on the master's cost.

    ``reorders`` has product_id and order_quantity. The order date is the
    first day after the last month of ``inventory``; equal costs go to the
    smaller supplier id. A product that nobody offers then keeps its row.
    """
    day = month_start(add_months_key(inventory.select(F.max("month")).scalar(), 1))
    cheapest = (history.where(_holds_on(day)).groupBy("product_id")
                .agg(F.min(F.struct("unit_cost", "supplier_id")).alias("_best"))
                .select("product_id", "_best.unit_cost", "_best.supplier_id"))
    listed = products.select("product_id", F.col("unit_cost").alias("_list_cost"))
    quantity = F.col("order_quantity").cast("decimal(19,0)")
    return (reorders.select("product_id", "order_quantity").join(cheapest, "product_id", "left")
            .join(listed, "product_id", "left")
            .select("product_id", "order_quantity", "supplier_id", "unit_cost",
                    (quantity * F.col("unit_cost")).cast(_AMOUNT).alias("order_cost"),
                    (quantity * (F.col("_list_cost") - F.col("unit_cost"))).cast(_AMOUNT).alias("saving")))


def missed_savings(clean: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """What each product's sales cost more than the cheapest supplier charged on the day of each sale.

    Lines are added up per product and day, and periods of all suppliers with
    the same first and last day are reduced to the lowest cost, before the
    two meet. So what is joined is bounded by the calendar for every product,
    however many lines or suppliers it has. Lines on days without an offer
    only count in ``lines``.
    """
    days = (clean.where(F.col("date").isNotNull()).groupBy("product_id", "date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_cost").alias("cost"))
            .join(products.select("product_id"), "product_id", "left_semi"))
    periods = (history.groupBy(F.col("product_id").alias("_product"), "valid_from", "valid_to")
               .agg(F.min("unit_cost").alias("unit_cost")))
    offered = (F.col("product_id") == F.col("_product")) & _holds_on(F.col("date"))
    best = (days.join(periods, offered, "left").groupBy("product_id", "date")
            .agg(*[F.first(c).alias(c) for c in ("lines", "units", "cost")], F.min("unit_cost").alias("best")))
    compared = F.col("best").isNotNull()
    amount = lambda c: F.coalesce(F.sum(F.when(compared, c)), F.lit(0)).cast(_AMOUNT)
    return (best.groupBy("product_id")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.coalesce(F.sum(F.when(compared, F.col("lines"))), F.lit(0)).cast("bigint").alias("compared_lines"),
                 amount(F.col("cost")).alias("booked_cost"),
                 amount(F.col("units").cast("decimal(19,0)") * F.col("best")).alias("best_cost"))
            .withColumn("missed_saving", (F.col("booked_cost") - F.col("best_cost")).cast(_AMOUNT)))
