"""Stock: units sold per month, the monthly stock ledger and snapshot checks.

The ledger's closing stock obeys ``closing = max(0, opening + procured −
sold)`` with ``opening`` the previous closing. That floor makes it a
recurrence (Lindley's), but it has a closed form. With ``S(t)`` the initial
stock plus the running sum of ``procured − sold``:

    closing(t) = S(t) − min(0, min over j ≤ t of S(j))

so the whole ledger is two running window aggregates over one partitioning by
product, with no per-row loop. A product's partition holds one row per month,
however many sales lines the product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import add_months_key, month_key, month_spine, month_start
from brickyard.schemas import INVENTORY_COLUMNS


def monthly_units_sold(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product of the master and month, zero-sale months present.

    Months run from the first to the last month with a dated line. Quantities
    come from the raw table (copies count) floored at zero, null as zero.
    Lines are summed per (product, month) before they meet the product grid,
    and the grid is generated per product from the month range, a scalar
    subquery, rather than by joining products to a month table.
    """
    dated = raw.where(F.col("date").isNotNull()).select(
        "product_id", month_key("date").alias("month"), "quantity")
    # One scalar subquery holds both ends of the range; Spark runs it once.
    bounds = raw.select(F.struct(month_key(F.min("date")).alias("first"),
                                 month_key(F.max("date")).alias("last"))).scalar()
    grid = (products.select("product_id", F.explode(month_spine(bounds.getField("first"), bounds.getField("last")))
                            .alias("month_start"))
            .select("product_id", month_key("month_start").alias("month")))
    sold = dated.groupBy("product_id", "month").agg(
        F.sum(F.greatest(F.col("quantity"), F.lit(0))).alias("sold"))
    return (grid.join(sold, ["product_id", "month"], "left")
            .select("product_id", "month", F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("sold")))


def monthly_procured(receipts: DataFrame) -> DataFrame:
    """Units received per product and month; a null quantity counts as zero."""
    return (receipts.groupBy("product_id", month_key("received_date").alias("month"))
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("procured")))


def inventory_ledger(units_sold: DataFrame, receipts: DataFrame, opening_counts: DataFrame,
                     reorder_level: int = 120) -> DataFrame:
    """The monthly stock ledger per product, floored at zero every month.

    A shortfall is lost, not carried forward, and ``sold`` is not capped by
    stock. The first month opens with the counted initial stock (0 when
    absent or null). Receipts of products outside ``units_sold`` are ignored.
    """
    initial = opening_counts.select("product_id", F.col("initial_stock"))
    rows = (units_sold.join(monthly_procured(receipts), ["product_id", "month"], "left")
            .join(initial, "product_id", "left")
            .select("product_id", "month", "sold",
                    F.coalesce(F.col("procured"), F.lit(0)).cast("bigint").alias("procured"),
                    F.coalesce(F.col("initial_stock"), F.lit(0)).cast("bigint").alias("initial")))
    running = Window.partitionBy("product_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    balance = rows.withColumn("s", F.col("initial") + F.sum(F.col("procured") - F.col("sold")).over(running))
    floored = balance.withColumn(
        "closing_stock", (F.col("s") - F.least(F.lit(0), F.min("s").over(running))).cast("bigint"))
    previous = Window.partitionBy("product_id").orderBy("month")
    return floored.select(
        "product_id", "month",
        F.coalesce(F.lag("closing_stock").over(previous), F.col("initial")).alias("opening_stock"),
        "procured", "sold", "closing_stock",
        F.lit(reorder_level).cast("bigint").alias("reorder_level"))


def ledger_stockouts(ledger: DataFrame) -> DataFrame:
    """Product-months where demand exceeded available stock and the zero floor applied."""
    short = F.col("sold") - F.col("opening_stock") - F.col("procured")
    return (ledger.where(short > 0)
            .select("product_id", "month", "opening_stock", "procured", "sold", short.alias("lost_units")))


def stock_ageing(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """How many units of each product's stock came in when, oldest units having left first.

    One row per product and ``received_month`` with units still on hand in the
    ledger's latest month: going back from it, each month's receipts count
    until the closing stock is reached, and what is then missing is left from
    the ``opening`` count. A product's window has a row per month.
    """
    back = Window.partitionBy("product_id").orderBy(F.desc("month"))
    received = F.greatest(F.col("procured"), F.lit(0))
    rows = ledger.select(
        "product_id", "month", F.first("month").over(back).alias("latest"),
        F.first("closing_stock").over(back).alias("stock"), received.alias("received"),
        F.sum(received).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.lead("month").over(back).isNull().alias("is_first"))
    here = F.least(F.col("received"), F.col("stock") - F.col("upto") + F.col("received"))
    months = F.months_between(month_start("latest"), month_start("month")).cast("bigint")
    lot = lambda *values: F.struct(*[v.alias(name) for v, name in zip(values, ("received_month", "units", "months_old"))])
    opening = F.when(F.col("is_first"), F.col("stock") - F.col("upto"))
    lots = F.array(lot(F.col("month"), here, months), lot(F.lit("opening"), opening, F.lit(None).cast("bigint")))
    return (rows.select("product_id", F.inline(lots)).where(F.col("units") > 0)
            .join(products.select("product_id", "unit_cost"), "product_id")
            .select("product_id", "received_month", "units", "months_old",
                    (F.col("units").cast("decimal(19,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("stock_value")))


def latest_snapshots(inventory: DataFrame) -> DataFrame:
    """One row per (product, month): the snapshot with the greatest ``snapshot_at``.

    Rows equal in key and ``snapshot_at`` are copies, so taking the maximum of
    a struct led by ``snapshot_at`` is deterministic. It is an aggregate with
    a map-side partial step, not a sort of every key's rows.
    """
    others = [c for c in INVENTORY_COLUMNS if c not in ("product_id", "month", "snapshot_at")]
    latest = inventory.groupBy("product_id", "month").agg(
        F.max(F.struct("snapshot_at", *others)).alias("_row"))
    return latest.select("product_id", "month", *[F.col(f"_row.{c}").alias(c) for c in others],
                         F.col("_row.snapshot_at").alias("snapshot_at"))


def below_reorder_level(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the table's latest month with closing stock strictly under the reorder level.

    The latest month is a scalar subquery over all rows, unknown products
    included, taken before any filter. Rows then meet the product master
    (exact id match) for name and category. Lowest stock first.
    """
    latest = stock.select(F.max("month")).scalar()
    at_risk = stock.where((F.col("month") == latest) & (F.col("closing_stock") < F.col("reorder_level")))
    extra = [c for c in ("snapshot_at",) if c in stock.columns]
    return (at_risk.join(products.select("product_id", "product_name", "category"), "product_id")
            .orderBy("closing_stock", "product_id", *extra)
            .select("product_id", "product_name", "category", "month", "closing_stock", "reorder_level"))


def at_risk_inventory(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stored snapshot rows below reorder level in the latest month; each stored row stands alone."""
    return below_reorder_level(inventory, products)


def at_risk_latest_snapshot(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Products below reorder level in the latest month, judged on each key's latest snapshot."""
    return below_reorder_level(latest_snapshots(inventory), products)


def inventory_ledger_check(inventory: DataFrame) -> DataFrame:
    """Validate stored snapshots: balance errors, chain breaks and gaps.

    On each key's latest snapshot: ``balance`` where closing differs from
    ``max(0, opening + procured − sold)``; ``chain`` where the previous
    calendar month has a row whose closing differs from this opening; ``gap``
    where the previous calendar month is missing but an earlier month exists.
    One row per product, month and issue; clean months are absent.
    """
    snap = latest_snapshots(inventory)
    by_product = Window.partitionBy("product_id").orderBy("month")
    checked = (snap
               .withColumn("prev_month", F.lag("month").over(by_product))
               .withColumn("prev_closing", F.lag("closing_stock").over(by_product))
               .withColumn("expected_prev", add_months_key(F.col("month"), -1)))
    expected = F.greatest(F.lit(0), F.col("opening_stock") + F.col("procured") - F.col("sold"))
    follows = F.col("prev_month") == F.col("expected_prev")
    issues = F.array_compact(F.array(
        F.when(F.col("closing_stock") != expected, F.lit("balance")),
        F.when(follows & (F.col("opening_stock") != F.col("prev_closing")), F.lit("chain")),
        F.when(F.col("prev_month").isNotNull() & ~follows, F.lit("gap")),
    ))
    return checked.select("product_id", "month", F.explode(issues).alias("issue"))


def receipts_audit(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Receipts per month of receipt, with those the stock ledger ignores or counts as zero.

    One row per ``yyyy-MM`` of ``received_date``: ``receipts``, ``units``
    (null quantities as zero), ``unknown_product_receipts`` (product id in no
    master row, exact match) and ``null_quantity_receipts``. Receipts are
    counted per product first, so the master join is at product grain.
    """
    per_product = receipts.groupBy("product_id", month_key("received_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units"),
        F.count_if(F.col("quantity").isNull()).alias("nulls"))
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    flagged = per_product.join(known, "product_id", "left")
    return flagged.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("receipts"), F.sum("units").cast("bigint").alias("units"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("unknown_product_receipts"),
        F.sum("nulls").cast("bigint").alias("null_quantity_receipts"))


def snapshot_revision_audit(inventory: DataFrame) -> DataFrame:
    """Stock snapshots revised after their first load, with what changed.

    One row per (product, month) holding more than one distinct
    ``snapshot_at``: the number of revisions, and ``sold`` and
    ``closing_stock`` of the first and of the latest snapshot. Copies of one
    snapshot are not revisions.
    """
    per_key = inventory.groupBy("product_id", "month").agg(
        F.count_distinct("snapshot_at").alias("versions"),
        F.min(F.struct("snapshot_at", "sold", "closing_stock")).alias("_first"),
        F.max(F.struct("snapshot_at", "sold", "closing_stock")).alias("_last"))
    return per_key.where(F.col("versions") > 1).select(
        "product_id", "month", (F.col("versions") - 1).cast("bigint").alias("revisions"),
        F.col("_first.sold").alias("first_sold"), F.col("_last.sold").alias("latest_sold"),
        F.col("_first.closing_stock").alias("first_closing_stock"),
        F.col("_last.closing_stock").alias("latest_closing_stock"))


def ledger_vs_snapshot(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """The computed stock ledger beside the stored snapshots, per product and month.

    A full outer join at product-month grain of the ledger's closing stock
    and each key's latest snapshot: ``difference = snapshot − ledger``, null
    where either side is missing. Shows where the stored stock diverges from
    what sales, receipts and opening counts imply.
    """
    snap = latest_snapshots(inventory).select("product_id", "month",
                                              F.col("closing_stock").alias("snapshot_closing_stock"))
    both = ledger.select("product_id", "month", F.col("closing_stock").alias("ledger_closing_stock")).join(
        snap, ["product_id", "month"], "full")
    return both.select("product_id", "month", "ledger_closing_stock", "snapshot_closing_stock",
                       (F.col("snapshot_closing_stock") - F.col("ledger_closing_stock")).alias("difference"))
