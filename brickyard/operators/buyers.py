"""Whether customers come back: retention by first month, and a model of who buys next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import month_key, month_spine

_AMOUNT = "decimal(38,2)"


def customer_retention(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and each month since: customers still buying, their share and revenue.

    Lines are added up per customer and month first. All groups together have
    a row per pair of months, so filling the months without purchases and
    finding the last month take one small task.
    """
    bought = (clean.where(F.col("date").isNotNull()).groupBy("customer_id", month_key("date").alias("month"))
              .agg(F.sum("net_revenue").alias("revenue"))
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    own = Window.partitionBy("customer_id")
    groups = bought.withColumn("first_month", F.min("month").over(own)).groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    found = F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue"))))
    starts = (groups.groupBy("first_month").agg(found.alias("found"), F.max("month").alias("_last"))
              .withColumn("last", F.max("_last").over(Window.partitionBy())))
    rows = starts.select("first_month", F.posexplode(month_spine(F.col("first_month"), F.col("last")))
                         .alias("months_since", "start"), "found").withColumn("month", month_key("start"))
    now, size = F.col("found")[F.col("month")], F.col("found")[F.col("first_month")]["active"]
    active = F.coalesce(now["active"], F.lit(0))
    return rows.select("first_month", "month", F.col("months_since").cast("bigint").alias("months_since"),
                       size.alias("customers"), active.alias("active"), (active / size).alias("retention"),
                       F.coalesce(now["revenue"], F.lit(0)).cast(_AMOUNT).alias("revenue"))


_SEASON = [f"month_{m}" for m in range(1, 13)]
_INPUTS = ["habit", "recent", "lately", "last_month", "last_year", "pause", *_SEASON]


def _log_odds(hits: Column, months: Column) -> Column:
    """Log odds of a share, pulled towards one half when it rests on few months."""
    return F.log((hits + 0.5) / (months - hits + 0.5))


def _features(bought: DataFrame, first: int, last: int) -> DataFrame:
    """A row per customer and month number from ``first`` to ``last`` that follows a purchase.

    ``bought`` has customer_id and ``months``, the numbers of all months with
    a purchase. Inputs only look at months before the row's own.
    """
    rows = bought.select("customer_id", "months", F.array_min("months").alias("start")).select(
        "*", F.explode(F.filter(F.sequence(F.lit(first), F.lit(last)), lambda m: m > F.col("start"))).alias("number"))
    rows = rows.withColumn("before", F.filter("months", lambda m: m < F.col("number")))
    age = F.col("number") - F.col("start")

    def within(n: int) -> Column:
        return F.size(F.filter("before", lambda m: m >= F.col("number") - n))

    month = F.col("number") % 12 + 1
    return rows.select(
        "customer_id", "number", F.array_contains("months", F.col("number")).alias("bought"),
        # The first purchase is what made the customer one, so it says nothing about the habit.
        _log_odds(F.size("before") - 1, age - 1).alias("habit"),
        _log_odds(within(12), F.least(age, F.lit(12))).alias("recent"),
        _log_odds(within(3), F.least(age, F.lit(3))).alias("lately"),
        within(1).cast("double").alias("last_month"),
        F.array_contains("before", F.col("number") - 12).cast("double").alias("last_year"),
        F.log(F.col("number") - F.array_max("before")).alias("pause"),
        *[(month == i).cast("double").alias(name) for i, name in enumerate(_SEASON, 1)])


def _train(rows: DataFrame) -> LogisticRegressionModel | None:
    known = VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(rows)
    if known.isEmpty():
        return None
    return LogisticRegression(labelCol="label", regParam=1e-3).fit(
        known.select("features", F.col("bought").cast("double").alias("label")))


def _score(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    if model is None:  # nothing to learn from yet: even odds
        return rows.select("customer_id", "number", "bought", F.lit(0.5).alias("probability"))
    scored = model.transform(VectorAssembler(inputCols=_INPUTS, outputCol="features").transform(rows))
    return scored.select("customer_id", "number", "bought", vector_to_array("probability")[1].alias("probability"))


def purchase_months(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id`` and the numbers of the ``months`` in which each known customer bought; at most one per month."""
    number = (F.year("date") * 12 + F.month("date") - 1).alias("number")
    return (lines.where(F.col("date").isNotNull()).groupBy("customer_id").agg(F.collect_set(number).alias("months"))
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def next_month_buyers(bought: DataFrame) -> DataFrame:
    """Probability of a purchase per customer: for the last month, held out from training, and for the coming one.

    ``bought`` is :func:`purchase_months`, read several times, so store it
    first. The last month is scored by a model that was trained on earlier
    months only; the coming one by a model trained again on all.
    """
    last = bought.select(F.max(F.array_max("months"))).first()[0]
    schema = "customer_id string, month string, bought boolean, probability double"
    if last is None:
        return bought.sparkSession.createDataFrame([], schema)
    first = bought.select(F.min(F.array_min("months"))).first()[0]
    earlier = bought.where(F.array_min("months") < last)

    def learned(until: int) -> LogisticRegressionModel | None:
        return _train(_features(earlier, first, until)) if until > first else None

    tested = _score(learned(last - 1), _features(earlier, last, last))
    coming = _score(learned(last), _features(earlier, last + 1, last + 1)).withColumn("bought", F.lit(None).cast("boolean"))
    month = month_key(F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)))
    return tested.unionByName(coming).select("customer_id", month.alias("month"), "bought", "probability")
