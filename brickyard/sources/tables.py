"""Parquet tables of the distributor, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller later selects.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: read_table(spark, tables_dir, name) for name in names}
