"""Structured Streaming versions of the cleaning, audits and reports.

Raw lines arrive as a stream (in ``loaded_at`` order, in batches of any
size). Late lines count whenever they arrive: no watermark drops anything, so
every clean line is kept for as long as the stream runs, to know its copies.
The clean table and the monthly and category reports keep them in Parquet
files and read back only the sale months that a micro-batch has lines for; the
city report keeps them in the checkpointed state store.

Each report logs what every micro-batch adds, and its view adds it up.
``foreachBatch`` writes each micro-batch into its own folder of the log, so a
batch replayed after a restart replaces its rows rather than adding to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard import schemas
from brickyard.functions.dates import month_key
from brickyard.operators.quality import clean_lines
from brickyard.operators.reports import margin_percent, rounded
from brickyard.plans.loads import (
    exists, in_months_of, merge_clean_batch, merge_inventory_snapshots, new_lines, read_or_empty)
from brickyard.session import STATE_CONF

BATCH = "batch_id"


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales lines arriving as Parquet files in ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(schemas.SALES_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def inventory_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stock snapshots arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schemas.INVENTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Session settings for streams started inside; each stream keeps a copy, the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(spark: SparkSession, writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    with _state_on_disk(spark):
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def clean_stream(raw: DataFrame) -> DataFrame:
    """Clean streaming lines; a line equal in the ten columns to one already seen is dropped, however late."""
    return clean_lines(raw).dropDuplicates(schemas.SALES_COLUMNS)


def start_sales_clean(raw: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Stream the clean lines into a stored Parquet table, each line once.

    The table itself tells which lines have been seen. A micro-batch reads the
    sale months it has lines for; its own lines are stored in order of date, so
    that later ones can skip the rest. A batch replayed after a restart adds
    only what is still missing.
    """
    spark = raw.sparkSession
    if exists(spark, f"{table_path}/_spark_metadata"):  # readers would see only the files listed there
        raise ValueError(f"{table_path} was written by a file sink: name a new table and checkpoint")

    def add(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_empty(spark, table_path, schemas.SALES_CLEAN).where(in_months_of(batch))
        new_lines(batch, stored).sortWithinPartitions("date").write.mode("append").parquet(table_path)

    return _start(spark, raw.writeStream.outputMode("append").foreachBatch(add), checkpoint, trigger)


def start_sales_clean_merge(raw: DataFrame, table_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Stream the clean lines into the stored table by merging each micro-batch.

    The same lines as :func:`start_sales_clean` stores, in a table partitioned
    by sale month: each micro-batch is de-duplicated with a map-side combine,
    so a very hot group of copies collapses before any shuffle, and only the
    stored months it touches are read. The merge is idempotent, so a batch
    replayed after a restart inserts nothing twice. Read the result with
    :func:`brickyard.plans.loads.read_clean_table`.
    """
    spark = raw.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_clean_batch(spark, batch, table_path)

    return _start(spark, raw.writeStream.outputMode("append").foreachBatch(merge), checkpoint, trigger)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows under its batch id."""
    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def _start_additions(lines: DataFrame, keys: Sequence[str], added: Sequence[F.Column], path: str, checkpoint: str,
                     trigger: dict | None) -> StreamingQuery:
    """Log what each micro-batch adds per key."""
    write = changelog_writer(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(*keys).agg(*added), batch_id)

    return _start(lines.sparkSession, lines.writeStream.outputMode("append").foreachBatch(add), checkpoint, trigger)


def _start_clean_additions(raw: DataFrame, report: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                           trigger: dict | None) -> StreamingQuery:
    """Log the report on the clean lines that each micro-batch is the first to bring.

    These lines are stored with the checkpoint, in a folder per micro-batch and
    in order of date. A batch is compared with the earlier folders only, so one
    replayed after a restart finds the same lines again and replaces its own.
    """
    spark, seen = raw.sparkSession, f"{checkpoint}/lines"
    schema = schemas.T.StructType([*schemas.SALES_CLEAN.fields, schemas.T.StructField(BATCH, schemas.T.LongType())])
    store, write = changelog_writer(seen), changelog_writer(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = read_or_empty(spark, seen, schema).where((F.col(BATCH) < batch_id) & in_months_of(batch))
        store(new_lines(batch, earlier).sortWithinPartitions("date"), batch_id)
        write(report(spark.read.schema(schemas.SALES_CLEAN).parquet(f"{seen}/{BATCH}={batch_id}")), batch_id)

    return _start(spark, raw.writeStream.outputMode("append").foreachBatch(add), checkpoint, trigger)


# ---- running reports -------------------------------------------------------

def start_monthly_revenue(raw: DataFrame, log_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Revenue per month that each micro-batch of clean lines adds; a repeated line counts once."""
    def report(lines: DataFrame) -> DataFrame:
        return lines.groupBy(month_key("date").alias("month")).agg(F.sum("net_revenue").alias("revenue_added"))
    return _start_clean_additions(raw, report, log_path, checkpoint, trigger)


def monthly_revenue_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Current monthly revenue, rounded half away from zero."""
    return spark.read.parquet(log_path).groupBy("month").agg(rounded(F.sum("revenue_added")).alias("revenue"))


def start_category_revenue(raw: DataFrame, products: DataFrame, log_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Revenue and margin per category that each micro-batch of clean lines adds, summed per product before the join."""
    def report(lines: DataFrame) -> DataFrame:
        per_product = lines.groupBy("product_id").agg(
            F.sum("net_revenue").alias("revenue"), F.sum(F.col("net_revenue") - F.col("total_cost")).alias("margin"))
        return per_product.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
            F.sum("revenue").alias("revenue_added"), F.sum("margin").alias("margin_added"))
    return _start_clean_additions(raw, report, log_path, checkpoint, trigger)


def category_revenue_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Current category revenue, margin and margin percent."""
    revenue, margin = F.sum("revenue_added"), F.sum("margin_added")
    return spark.read.parquet(log_path).groupBy("category").agg(
        rounded(revenue).alias("total_revenue"), rounded(margin).alias("gross_margin"),
        margin_percent(margin, revenue).alias("margin_pct"))


def start_city_revenue(raw: DataFrame, customers: DataFrame, log_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Revenue per (city, transaction id) that each micro-batch of clean lines adds.

    Streaming aggregates cannot count distinct values, and running totals per
    id would be a second state as large as the de-duplication's. So the log
    keeps what each batch adds, and the view adds it up.
    """
    joined = clean_stream(raw).join(customers.select("customer_id", "city"), "customer_id")
    return _start_additions(joined, ["city", "transaction_id"], [F.sum("net_revenue").alias("revenue_added")],
                            log_path, checkpoint, trigger)


def city_revenue_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Current revenue and distinct transactions per city."""
    per_id = spark.read.parquet(log_path).groupBy("city", "transaction_id").agg(F.sum("revenue_added").alias("revenue"))
    return per_id.groupBy("city").agg(rounded(F.sum("revenue")).alias("revenue"),
                                      F.count(F.lit(1)).cast("bigint").alias("transactions"))


def start_units_sold(raw: DataFrame, log_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Units per product and month that each micro-batch of raw lines adds, copies counted, floored at zero."""
    lines = raw.where(F.col("date").isNotNull()).select("product_id", month_key("date").alias("month"), "quantity")
    return _start_additions(lines, ["product_id", "month"],
                            [F.sum(F.greatest(F.col("quantity"), F.lit(0))).alias("sold_added")],
                            log_path, checkpoint, trigger)


def units_sold_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Current units sold per product and month."""
    return (spark.read.parquet(log_path).groupBy("product_id", "month")
            .agg(F.coalesce(F.sum("sold_added"), F.lit(0)).cast("bigint").alias("sold")))


# ---- running audits --------------------------------------------------------

def start_duplicate_ids(raw: DataFrame, log_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count the raw lines of each id in every micro-batch.

    The view reports an id as soon as its second line has arrived, in the
    same batch or a later one, with a count that keeps rising.
    """
    return _start_additions(raw.select("transaction_id"), ["transaction_id"],
                            [F.count(F.lit(1)).alias("occurrences_added")], log_path, checkpoint, trigger)


def duplicate_ids_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Current ids on more than one raw line, with their counts."""
    return (spark.read.parquet(log_path).groupBy("transaction_id")
            .agg(F.sum("occurrences_added").cast("bigint").alias("occurrences")).where(F.col("occurrences") > 1))


def start_line_audits(raw: DataFrame, log_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Count the bad-quantity and missing-discount lines of every micro-batch."""
    return _start_additions(raw.select("quantity", "discount_pct"), [], [
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity_added"),
        F.count_if(F.col("discount_pct").isNull()).alias("missing_discount_added")], log_path, checkpoint, trigger)


def audit_summary_view(spark: SparkSession, audits_path: str, duplicates_path: str) -> DataFrame:
    """Current audit totals: line audits plus the number of ids seen more than once."""
    lines = spark.read.parquet(audits_path)
    dups = duplicate_ids_view(spark, duplicates_path)
    nothing = F.lit(None).cast("bigint")
    stacked = (lines.select(F.col("bad_quantity_added").alias("bad"),
                            F.col("missing_discount_added").alias("missing"), nothing.alias("dup"))
               .unionByName(dups.agg(nothing.alias("bad"), nothing.alias("missing"),
                                     F.count(F.lit(1)).cast("bigint").alias("dup"))))
    return stacked.agg(F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad_quantity_rows"),
                       F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_discount_rows"),
                       F.coalesce(F.sum("dup"), F.lit(0)).cast("bigint").alias("duplicate_transaction_ids"))


# ---- stock snapshots -------------------------------------------------------

def start_inventory_merge(snapshots: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert each micro-batch of stock snapshots into the stored inventory table.

    The merge keeps the greatest ``snapshot_at`` per key and is idempotent, so
    a batch replayed after a restart leaves the table unchanged.
    """
    spark = snapshots.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_inventory_snapshots(spark, batch, table_path)

    writer = snapshots.writeStream.outputMode("append").foreachBatch(merge)
    return _start(spark, writer, checkpoint, trigger)
