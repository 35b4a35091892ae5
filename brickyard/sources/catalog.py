"""Named tables: register, materialise and query by SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_replace(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name``, replacing whatever held that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_create_as(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Drop table ``name`` if present, then store ``df`` as that table.

    The table is Parquet at ``location`` (on shared storage), so a rerun
    replaces it rather than doubling its rows.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text over the registered tables."""
    return spark.sql(text)
