"""Audits and cleaning of the raw sales export.

The audits read the raw table as stored, so a repeated bad line counts every
time. Cleaning keeps positive quantities, reads a missing discount as zero and
then removes whole-row copies. It compares all ten columns, not the
transaction id: two different lines that share an id both stay, and a line
exported again on a later night (different ``loaded_at``) is kept once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.schemas import PERCENT, SALES_COLUMNS


def audit_bad_quantity(raw: DataFrame) -> DataFrame:
    """One row: ``bad_quantity_rows``, rows whose quantity is zero or negative.

    A null quantity is not counted here, although cleaning drops it.
    """
    return raw.agg(F.count_if(F.col("quantity") <= 0).cast("bigint").alias("bad_quantity_rows"))


def audit_missing_discount(raw: DataFrame) -> DataFrame:
    """One row: ``missing_discount_rows``, rows whose discount is null."""
    return raw.agg(F.count_if(F.col("discount_pct").isNull()).cast("bigint")
                   .alias("missing_discount_rows"))


def audit_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids found on more than one raw row, with their row counts.

    The count is a hash aggregate with a map-side partial step, so an id
    repeated on a third of all rows still reaches the shuffle as one row per
    map task.
    """
    return (raw.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def audit_summary(raw: DataFrame) -> DataFrame:
    """The three audit totals in one row, each 0 rather than null when nothing is found.

    One scan: per-id counts carry the bad-quantity and missing-discount
    counts along, then one global aggregate sums them and counts the ids seen
    more than once (ids, not surplus rows).
    """
    per_id = raw.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("quantity") <= 0).alias("bad"),
        F.count_if(F.col("discount_pct").isNull()).alias("missing"),
    )
    return per_id.agg(
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_quantity_rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_discount_rows"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("duplicate_transaction_ids"),
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Filter and impute without removing copies: the per-line half of cleaning."""
    return (raw.where(F.col("quantity") > 0)
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0)).cast(PERCENT))
            .select(*SALES_COLUMNS))


def sales_clean(raw: DataFrame) -> DataFrame:
    """The clean sales table: positive quantities, missing discounts as 0, whole-row copies once.

    Imputation comes before de-duplication, so lines that differ only by a
    null versus a zero discount merge. Nothing is recomputed, trimmed or
    recased. ``distinct`` over the ten columns is the one unavoidable shuffle
    of fact rows; its partial aggregation collapses copies inside each map
    task before they are shuffled. Applying it to its own output changes
    nothing.
    """
    return clean_lines(raw).distinct()


# Copies of one line that a single task writes out; more of them are dealt to several tasks.
COPIES_PER_TASK = 100_000


def removed_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that :func:`sales_clean` leaves out, as stored, with the ``reason``.

    ``missing_quantity`` and ``bad_quantity`` (zero or negative) lines come
    back as often as stored. Of lines that are equal in the ten columns of
    the clean table, the one loaded first stays, at equal times one with a
    stored discount; each other one is a ``copy``. So these rows and those of
    the clean table together number exactly the raw rows.

    Equal lines are counted, not collected: a line stored a million times is
    one row with a count until its copies are written out again, in lots of
    ``COPIES_PER_TASK`` that different tasks take.
    """
    dropped = raw.where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).withColumn(
        "reason", F.when(F.col("quantity").isNull(), "missing_quantity").otherwise("bad_quantity"))
    stored = raw.where(F.col("quantity") > 0).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_rows"))
    own = [F.col(c) if c != "discount_pct" else F.coalesce(F.col(c), F.lit(0)).cast(PERCENT) for c in SALES_COLUMNS]
    stored = stored.withColumns({f"_{c}": value for c, value in zip(SALES_COLUMNS, own)}).withColumn(
        "_order", F.struct("loaded_at", F.col("discount_pct").isNull()))
    lines = stored.groupBy(*[F.col(f"_{c}").alias(f"_{c}_") for c in SALES_COLUMNS]).agg(
        F.min("_order").alias("_first"), F.sum("_rows").alias("_all")).where(F.col("_all") > 1)
    same = reduce(lambda a, b: a & b, [F.col(f"_{c}").eqNullSafe(F.col(f"_{c}_")) for c in SALES_COLUMNS])
    extra = F.col("_rows") - F.when(F.col("_order").eqNullSafe(F.col("_first")), 1).otherwise(0)
    lots = (stored.join(lines, same).withColumn("_extra", extra).where(F.col("_extra") > 0)
            .withColumn("_lot", F.explode(F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / COPIES_PER_TASK))))
            .select(*raw.columns, F.least(F.lit(COPIES_PER_TASK), F.col("_extra") - F.col("_lot") * COPIES_PER_TASK)
                    .alias("_size")))
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = (lots.repartition(tasks).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
              .select(*raw.columns, F.lit("copy").alias("reason")))
    return dropped.unionByName(copies)


def suspect_quantities(clean: DataFrame, reach: int = 3) -> DataFrame:
    """Clean lines whose quantity lies far above the product's usual ones, with the two quartiles it is judged by.

    A quartile is the smallest quantity that at least a quarter (three
    quarters) of the product's lines reach or stay below; lines above the
    upper one by more than ``reach`` times their distance come out. Lines are
    counted per product and quantity first, so a window holds one row per
    different quantity of a product, not its lines.
    """
    counts = clean.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("_lines"))
    own = Window.partitionBy("product_id")
    upto = F.sum("_lines").over(own.orderBy("quantity"))
    placed = counts.withColumns({"_upto": upto, "_all": F.sum("_lines").over(own)})
    quartile = lambda n: F.min(F.when(F.col("_upto") * 4 >= F.col("_all") * n, F.col("quantity")))
    usual = placed.groupBy("product_id").agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile"), F.max("quantity").alias("_most"))
    limit = F.col("upper_quartile") + reach * (F.col("upper_quartile") - F.col("lower_quartile"))
    # Products without such a line drop out before the lines are joined.
    return (clean.join(usual.where(F.col("_most") > limit), "product_id").where(F.col("quantity") > limit)
            .select("transaction_id", "date", "product_id", "customer_id", "quantity", "net_revenue",
                    "lower_quartile", "upper_quartile"))


def transaction_digits_bucket(transaction_id: str = "transaction_id", modulus: int = 1000):
    """The digits of a transaction id read as an integer, modulo ``modulus``."""
    # n mod 1000 is the number formed by n's last three digits, which avoids
    # overflow however long the id is.
    if modulus != 1000:
        raise ValueError("only the modulus 1000 is supported")
    digits = F.regexp_replace(F.col(transaction_id), r"[^0-9]", "")
    return F.when(digits != "", F.right(digits, F.lit(3)).cast("int"))


def inject_defects(sales: DataFrame, bucket: str = "transaction_id") -> DataFrame:
    """Plant the project's data defects in a clean sales table, chosen by key.

    With ``h`` the id's digits modulo 1000: ``h < 5`` sets the quantity to -1,
    ``5 <= h < 10`` blanks the discount, and rows with ``h`` in {0, 5, 500}
    appear twice as altered. Revenue is left as it was, as in a real export
    damaged after pricing. Chosen by key rather than at random, so every
    engine and every rerun plants the same defects.
    """
    h = transaction_digits_bucket(bucket)
    altered = (sales.withColumn("_h", h)
               .withColumn("quantity", F.when(F.col("_h") < 5, F.lit(-1).cast("bigint"))
                           .otherwise(F.col("quantity")))
               .withColumn("discount_pct",
                           F.when((F.col("_h") >= 5) & (F.col("_h") < 10), F.lit(None).cast(PERCENT))
                           .otherwise(F.col("discount_pct"))))
    times = F.when(F.col("_h").isin(0, 5, 500), 2).otherwise(1)
    return altered.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*SALES_COLUMNS)


def orphan_sales_audit(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean lines whose product or customer is missing from the masters.

    Two rows, ``unknown_product`` and ``unknown_customer``, with the number of
    such lines and their rounded revenue; 0 when there are none. One pass sums
    the lines per product and per customer (partial aggregation absorbs a hot
    key), so the anti-join runs at key grain, not line grain.
    """
    reason = F.when(F.grouping("product_id") == 0, "unknown_product").otherwise("unknown_customer")
    per_key = (clean.groupingSets([["product_id"], ["customer_id"]], "product_id", "customer_id")
               .agg(reason.alias("reason"), F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("revenue"))
               .withColumn("key", F.coalesce("product_id", "customer_id")))
    known = products.select(F.lit("unknown_product").alias("reason"), F.col("product_id").alias("key")).union(
        customers.select(F.lit("unknown_customer"), "customer_id"))
    unknown = per_key.join(known, ["reason", "key"], "left_anti")

    def totals(name: str):
        own = F.col("reason") == name
        return F.struct(
            F.lit(name).alias("reason"),
            F.coalesce(F.sum(F.when(own, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.round(F.sum(F.when(own, F.col("revenue"))), 0), F.lit(0)).cast("bigint").alias("revenue"))

    rows = unknown.agg(F.array(totals("unknown_product"), totals("unknown_customer")).alias("rows"))
    return rows.select(F.inline("rows"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table, copies included, one row per table."""
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
              for name, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def utc_date(ts: str = "loaded_at"):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_load_audit(raw: DataFrame) -> DataFrame:
    """How late raw lines reach the warehouse, per sale month.

    One row per month of sale date (null dates form a null month): ``lines``,
    ``late_lines`` (loaded more than one day after the sale, by UTC load date)
    and ``max_delay_days``. A month is final once no more late lines can
    arrive for it, which tells a monthly report when it can be frozen.
    """
    delay = F.datediff(utc_date("loaded_at"), F.col("date"))
    return (raw.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(delay > 1).cast("bigint").alias("late_lines"),
                 F.max(delay).cast("bigint").alias("max_delay_days")))
