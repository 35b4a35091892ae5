"""One label for each category, customer segment and city, however it was spelled in the masters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidied(value: Column | str) -> Column:
    """Text without white space at its ends and with single spaces inside, for every kind of Unicode white space."""
    single = F.regexp_replace(value, r"(?U)\s+", " ")
    return F.regexp_replace(single, "^ | $", "")


def labels(master: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The label for every stored value of ``fields``: ``field``, ``stored_value``, ``label``, ``row_count``.

    Values belong together if they are equal once tidied and lower-cased.
    Their label is the tidied spelling that most rows of the master hold; of
    equally frequent ones, the smallest. Values of white space only get a null
    label, and nulls have no row. Rows are counted per stored value first, so
    a frequent value is one row per map task afterwards.
    """
    values = master.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("stored_value"))
                                              for f in fields]))).where(F.col("stored_value").isNotNull())
    tidy = tidied("stored_value")
    stored = (values.groupBy("field", "stored_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .withColumns({"tidy": tidy, "same": F.lower(tidy)}))
    spellings = stored.groupBy("field", "same", "tidy").agg(F.sum("row_count").alias("rows"))
    chosen = spellings.groupBy("field", "same").agg(
        F.min(F.struct(-F.col("rows"), F.col("tidy").alias("spelling"))).getField("spelling").alias("label"))
    return stored.join(chosen, ["field", "same"]).select(
        "field", "stored_value", F.nullif("label", F.lit("")).alias("label"), "row_count")


def conform(master: DataFrame, labelled: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``master`` with the label from :func:`labels` in place of every value of ``fields``.

    Other columns, nulls and the number of rows stay as they are. A master conformed
    once is not changed by conforming it again.
    """
    out = master
    for field in fields:
        own = labelled.where(F.col("field") == field).select(
            F.col("stored_value").alias(field), F.col("label").alias("_label"))
        out = out.join(own, field, "left").drop(field).withColumnRenamed("_label", field)
    return out.select(*master.columns)
