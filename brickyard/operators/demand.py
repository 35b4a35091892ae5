"""A demand model learned from all products' monthly unit sales.

What products have in common, the season above all, is learned from all of
them at once: the model predicts how a month's sales relate to the product's
own recent level. Features reach back at least as many months as the forecast
looks ahead, so held-out and coming months are scored from what was known
before them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import month_key, month_start

HORIZON = 3
_SEASON = [f"month_{m}" for m in range(1, 13)]
_INPUTS = [*_SEASON, "last_year", "trend"]


def _month_number(month: Column) -> Column:
    start = month_start(month)
    return F.year(start) * 12 + F.month(start) - 1


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` of (product_id, number, sold) with the model's inputs, its target and the ``level`` both relate to.

    ``level`` is the product's mean monthly sale over all its known months,
    and at least 1. ``last_year`` is the sale twelve months before, ``trend``
    the mean of the year that ends ``HORIZON`` months before the row. A
    product has one row a month, so its window is small.
    """
    own = Window.partitionBy("product_id").orderBy("number")
    known = F.avg("sold").over(Window.partitionBy("product_id"))
    leveled = rows.select("*", F.greatest(F.lit(1.0), known).alias("level"),
                          F.avg("sold").over(own.rangeBetween(-12, -12)).alias("_year_ago"),
                          F.avg("sold").over(own.rangeBetween(-HORIZON - 11, -HORIZON)).alias("_year"))
    month = F.col("number") % 12 + 1
    ratio = {"last_year": "_year_ago", "trend": "_year"}
    return leveled.select(
        "product_id", "number", "sold", "level",
        *[F.when(month == i, 1.0).otherwise(0.0).alias(name) for i, name in enumerate(_SEASON, 1)],
        # A ratio far above the usual, as after a month out of stock, says little more than a high one.
        *[F.least(F.lit(4.0), F.coalesce(F.col(c) / F.col("level"), F.lit(1.0))).alias(name)
          for name, c in ratio.items()],
        (F.col("sold") / F.col("level")).alias("ratio"))


def _inputs(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(_features(rows))


def train(rows: DataFrame) -> LinearRegressionModel | None:
    """Fit the model to the known sales of all products; None if there are none."""
    known = _inputs(rows).where(F.col("ratio").isNotNull()).withColumn("ratio", F.least(F.lit(6.0), "ratio"))
    if known.isEmpty():
        return None
    return LinearRegression(labelCol="ratio", regParam=1e-3, solver="normal").fit(known)


def forecast(model: LinearRegressionModel, rows: DataFrame, first: int) -> DataFrame:
    """``forecast_units``, never below 0, for the rows from month number ``first`` on."""
    scored = model.transform(_inputs(rows).where(F.col("number") >= first))
    return scored.select("product_id", "number",
                         F.greatest(F.lit(0.0), F.col("prediction") * F.col("level")).alias("forecast_units"))


def demand_forecast(snapshots: DataFrame) -> DataFrame:
    """Tested and coming monthly demand per product: ``product_id``, ``month``, ``sold``, ``forecast_units``.

    ``snapshots`` holds one row per product and month and is read several
    times, so store it first. The last three calendar months are forecast by
    a model that has not seen them, the three after them by one trained again
    on everything. Products without a row before the held-out months have no rows.
    """
    rows = snapshots.select("product_id", _month_number(F.col("month")).cast("int").alias("number"),
                            F.col("sold").cast("double").alias("sold"))
    last = rows.select(F.max("number")).first()[0]
    schema = "product_id string, month string, sold bigint, forecast_units double"
    earlier = rows.where(F.col("number") <= (last or 0) - HORIZON)
    first_model = train(earlier)
    if first_model is None:
        return snapshots.sparkSession.createDataFrame([], schema)

    def ahead(start: int) -> DataFrame:
        months = F.array(*[F.lit(start + h) for h in range(HORIZON)])
        return earlier.select("product_id").distinct().select(
            "product_id", F.explode(months).alias("number"), F.lit(None).cast("double").alias("sold"))

    tested = forecast(first_model, earlier.unionByName(ahead(last - HORIZON + 1)), last - HORIZON + 1)
    coming = forecast(train(rows), rows.unionByName(ahead(last + 1)), last + 1)
    month = month_key(F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)))
    sold = rows.select("product_id", "number", F.col("sold").cast("bigint").alias("sold"))
    return tested.unionByName(coming).join(sold, ["product_id", "number"], "left").select(
        "product_id", month.alias("month"), "sold", "forecast_units")
