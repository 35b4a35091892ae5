"""Incremental loads into stored tables: nightly CSV files, clean-table upserts and stock snapshots.

Stored tables are Parquet folders partitioned by a column that bounds the
work of one load: the raw table by load, the clean table by sale month, the
inventory table by month. A load appends to the partitions it touches, so a
night's work is proportional to the night's data, not to the history. Every
load is idempotent: applying it again after a stop converges to the same
table.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard import schemas
from brickyard.functions.dates import month_key
from brickyard.operators import inventory, quality, sourcing
from brickyard.sources.csv import csv_scan_tolerant

SOURCE_FILE = "source_file"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty one before the first load."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder this process created under a fresh unique name in the same run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


# ---- nightly CSV load ------------------------------------------------------

LOAD = "load"
RAW_STORED = schemas.T.StructType(schemas.SALES_RAW.fields + [
    schemas.T.StructField(SOURCE_FILE, schemas.T.StringType()), schemas.T.StructField(LOAD, schemas.T.LongType())])
LOADED_FILES = schemas.T.StructType([
    schemas.T.StructField(SOURCE_FILE, schemas.T.StringType()), schemas.T.StructField("bad_lines", schemas.T.LongType()),
    schemas.T.StructField(LOAD, schemas.T.LongType())])

CLEAN_BUILT = schemas.T.StructType([schemas.T.StructField(LOAD, schemas.T.LongType())])


def _relative(path: F.Column, root: str) -> F.Column:
    """``path`` relative to the folder ``root`` (the same for listing URIs and input file names)."""
    name = re.escape(root.rstrip("/").rsplit("/", 1)[-1])
    return F.regexp_extract(path, f"/{name}/(.*)$", 1)


def landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Paths, relative to ``landing_dir``, of the CSV files waiting there (contents are not read)."""
    if not exists(spark, landing_dir):
        return spark.createDataFrame([], f"{SOURCE_FILE} string")
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
              .option("recursiveFileLookup", "true").load(landing_dir).select("path"))
    return listed.select(_relative(F.col("path"), landing_dir).alias(SOURCE_FILE))


def nightly_sales_load(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Load pending nightly CSV files into the stored raw table and rebuild the clean table.

    ``loaded_files`` lists every file dealt with, one row each; those are
    skipped. All pending files are parsed in one distributed pass with the
    declared schema. A file is rejected whole if a value does not parse or its
    header is not the declared one, and listed with its number of bad lines.

    Accepted rows become one new partition of the raw table, numbered after
    the last load listed. The list is written last, so a load stopped before
    that is done again under the same number and replaces its own partition.
    Repeated lines inside or across files are data and stay. The run's staging
    copy of the parsed files is removed once the raw table is written.

    The clean table is rebuilt from all loads, and the last of them is noted
    when it is complete. A run that finds that load noted and nothing new
    leaves the table as it is. Returns the stored clean table.
    """
    raw_path, files_path, clean_path, built_path = (
        f"{store_dir}/{name}" for name in ("sales_raw", "loaded_files", "sales_clean", "sales_clean_built"))
    listed = read_or_empty(spark, files_path, LOADED_FILES)
    pending = landing_files(spark, landing_dir).join(listed, SOURCE_FILE, "left_anti")
    names = [r[SOURCE_FILE] for r in pending.orderBy(SOURCE_FILE).collect()]
    if names:
        load = (listed.agg(F.max(LOAD)).first()[0] or 0) + 1
        staging = f"{store_dir}/_staging/{uuid.uuid4().hex}"
        parsed = csv_scan_tolerant(spark, [f"{landing_dir.rstrip('/')}/{name}" for name in names], schemas.SALES_RAW)
        parsed.withColumn(SOURCE_FILE, _relative(F.col("_file"), landing_dir)).drop("_file").write.parquet(staging)
        staged = spark.read.parquet(staging)
        headers = F.count_if("_is_header")
        bad = (staged.groupBy(SOURCE_FILE)
               .agg((F.count_if("_is_bad") + F.abs(headers - 1)).alias("bad_lines")).where("bad_lines > 0"))
        good = staged.where("not _is_header").join(bad, SOURCE_FILE, "left_anti")
        good.select(*schemas.SALES_RAW.names, SOURCE_FILE).write.mode("overwrite").parquet(f"{raw_path}/{LOAD}={load}")
        (spark.createDataFrame([(name,) for name in names], f"{SOURCE_FILE} string").join(bad, SOURCE_FILE, "left")
         .coalesce(1).write.mode("overwrite").parquet(f"{files_path}/{LOAD}={load}"))
        _remove_own_folder(spark, staging)
    last, built = (read_or_empty(spark, path, schema).agg(F.max(LOAD)).first()[0]
                   for path, schema in ((files_path, LOADED_FILES), (built_path, CLEAN_BUILT)))
    if last is None or built != last or not exists(spark, f"{clean_path}/_SUCCESS"):
        raw = read_or_empty(spark, raw_path, RAW_STORED)
        quality.sales_clean(raw).write.mode("overwrite").parquet(clean_path)
        spark.createDataFrame([(last,)], CLEAN_BUILT).coalesce(1).write.mode("overwrite").parquet(built_path)
    return spark.read.schema(schemas.SALES_CLEAN).parquet(clean_path)


def rejected_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Files the nightly load rejected, with their number of bad lines (a missing or wrong header counts as one)."""
    return read_or_empty(spark, f"{store_dir}/loaded_files", LOADED_FILES).where("bad_lines > 0").drop(LOAD)


# ---- clean-table upsert ----------------------------------------------------

SALE_MONTH = "sale_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value
CLEAN_STORED = schemas.T.StructType(schemas.SALES_CLEAN.fields + [
    schemas.T.StructField(SALE_MONTH, schemas.T.StringType())])


def new_lines(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The clean lines of a batch of raw lines, each once, without those equal in all ten columns to a stored one.

    One grouping of both removes the copies and looks up the stored lines, so
    each line is shuffled once, and the copies inside a task are one row by then.
    """
    marked = [df.select(*schemas.SALES_COLUMNS, F.lit(is_stored).alias("_stored"))
              for df, is_stored in ((quality.clean_lines(batch), False), (stored, True))]
    return (marked[0].unionByName(marked[1]).groupBy(*schemas.SALES_COLUMNS).agg(F.max("_stored").alias("_stored"))
            .where(~F.col("_stored")).drop("_stored"))


def in_months_of(batch: DataFrame) -> F.Column:
    """A filter for the sale dates that share a month with a clean line of ``batch``, and for missing dates.

    Its bounds are plain dates, so a scan skips what is stored for other months.
    """
    months = quality.clean_lines(batch).agg(F.collect_set(F.trunc("date", "month"))).first()[0]
    spans = [F.col("date").between(F.lit(month), F.last_day(F.lit(month))) for month in sorted(months)]
    return reduce(lambda a, b: a | b, spans, F.col("date").isNull())


def merge_clean_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge one night's raw lines into the stored clean table.

    The batch is cleaned as the full table would be; a cleaned line is
    inserted unless a row equal in all ten columns is stored. Equal rows
    share their sale date and so their sale month, the table's partition
    column: only the folders of the batch's months (a bounded set of
    calendar months) are listed and read. Applying a batch twice inserts
    nothing the second time, and a batch re-applied after a stop mid-write
    inserts only what is still missing.
    """
    sale_month = F.coalesce(month_key("date"), F.lit(NO_MONTH))
    months = quality.clean_lines(batch).agg(F.collect_set(sale_month)).first()[0]
    if not months:
        return
    folders = [path for m in months if exists(spark, path := f"{table_path}/{SALE_MONTH}={m}")]
    stored = (spark.read.schema(CLEAN_STORED).option("basePath", table_path).parquet(*folders) if folders
              else spark.createDataFrame([], CLEAN_STORED))
    (new_lines(batch, stored).withColumn(SALE_MONTH, month_key("date"))
     .write.mode("append").partitionBy(SALE_MONTH).parquet(table_path))


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored clean table in its ten columns."""
    return read_or_empty(spark, table_path, CLEAN_STORED).select(*schemas.SALES_COLUMNS)


# ---- stock snapshot merge --------------------------------------------------

def merge_inventory_snapshots(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert stock snapshots into the stored inventory table keyed by (product, month).

    A snapshot is appended to its month's partition if none as late is stored
    for its key; ``read_inventory_table`` returns the latest one per key.
    Stored files are never rewritten, so a stop at any moment loses nothing
    and the batch is simply merged again. Merging the same rows again appends
    nothing. Rows of products missing from the master are kept.
    """
    incoming = inventory.latest_snapshots(batch)
    months = incoming.agg(F.collect_set("month")).first()[0]
    folders = [path for m in months if exists(spark, path := f"{table_path}/month={m}")]
    if folders:
        stored = spark.read.schema(schemas.INVENTORY).option("basePath", table_path).parquet(*folders)
        incoming = incoming.join(stored, _null_safe_match(incoming, stored, ["product_id", "month"])
                                 & (stored["snapshot_at"] >= incoming["snapshot_at"]), "left_anti")
    incoming.write.mode("append").partitionBy("month").parquet(table_path)


def read_inventory_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest stored snapshot of every product and month, in its eight columns."""
    return inventory.latest_snapshots(read_or_empty(spark, table_path, schemas.INVENTORY)) \
        .select(*schemas.INVENTORY_COLUMNS)


# ---- supplier costs --------------------------------------------------------

BUCKET = "bucket"
COST_BUCKETS = 16  # a supplier and product stay in one bucket, so this must not change for a stored history
_BUCKET_FIELD = schemas.T.StructField(BUCKET, schemas.T.IntegerType())
OFFERS_STORED = schemas.T.StructType(schemas.SUPPLIER_OFFERS.fields + [_BUCKET_FIELD])
COSTS_STORED = schemas.T.StructType([
    schemas.T.StructField("supplier_id", schemas.T.StringType()),
    schemas.T.StructField("product_id", schemas.T.StringType()),
    schemas.T.StructField("valid_from", schemas.T.DateType()), schemas.T.StructField("valid_to", schemas.T.DateType()),
    schemas.T.StructField("unit_cost", schemas.MONEY), _BUCKET_FIELD])


def merge_supplier_offers(spark: SparkSession, batch: DataFrame, store_dir: str) -> None:
    """Merge price list entries into the stored cost history.

    New entries are appended to the stored offers; then the history of their
    buckets of suppliers and products is derived anew from all offers stored
    there and replaces the old one. A late or corrected entry is thus treated
    as if it had come in time, and entries merged again, or merged in another
    order, give the same history. A merge that was stopped is simply run again.
    """
    offers_path, history_path = f"{store_dir}/offers", f"{store_dir}/history"
    incoming = batch.select(*schemas.SUPPLIER_OFFERS.names).withColumn(
        BUCKET, F.pmod(F.xxhash64(*sourcing.PAIR), F.lit(COST_BUCKETS)).cast("int"))
    buckets = incoming.agg(F.collect_set(BUCKET)).first()[0]
    if not buckets:
        return
    stored = read_or_empty(spark, offers_path, OFFERS_STORED).where(F.col(BUCKET).isin(buckets))
    incoming.join(stored, [BUCKET, "offer_id"], "left_anti").hint("rebalance", BUCKET) \
        .write.mode("append").partitionBy(BUCKET).parquet(offers_path)
    offers = spark.read.schema(OFFERS_STORED).parquet(offers_path).where(F.col(BUCKET).isin(buckets))
    same_bucket = F.pmod(F.xxhash64(*sourcing.PAIR), F.lit(COST_BUCKETS)).cast("int")
    (sourcing.cost_history(offers).withColumn(BUCKET, same_bucket).hint("rebalance", BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(history_path))


def read_cost_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored periods of cost per supplier and product."""
    return read_or_empty(spark, f"{store_dir}/history", COSTS_STORED).drop(BUCKET)
