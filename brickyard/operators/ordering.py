"""Consecutive numbering of rows in a total order, computed without one task.

A global running sum over an ordered window would move every row into one
partition. Instead rows are range-partitioned on the order keys, each range
is summed on its own, and the range totals (one row per partition, so bounded
by the partition count) are turned into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.session import shared_dir


def running_sums(df: DataFrame, order: Sequence[str], weights: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """The ``order`` and ``weights`` columns of ``df``, with two sums per weight.

    For a weight ``w``, ``before_w`` adds it up over all rows before this one
    and ``total_w`` over all rows, both 0 where there is nothing to add.
    ``order`` must be a total order (its last key unique); callers join the
    result back on those keys where they need other columns. The
    range-partitioned rows are checkpointed to the shared checkpoint folder
    so that partition numbers stay fixed between the two passes and survive
    a lost executor.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.select(*order, *weights)
             .repartitionByRange(n, *order)
             .withColumn("_part", F.spark_partition_id())
             .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumns({f"_local_{w}": F.coalesce(F.sum(w).over(within), F.lit(0)) for w in weights})
    parts = keyed.groupBy("_part").agg(*[F.sum(w).alias(f"_sum_{w}") for w in weights])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *[
        F.coalesce(F.sum(f"_sum_{w}").over(window), F.lit(0)).alias(f"_{name}_{w}")
        for w in weights for name, window in (("offset", before), ("total", Window.partitionBy()))])
    # ``offsets`` has one row per partition, a bound set by ``n``, so it is broadcast.
    return local.join(F.broadcast(offsets), "_part").select(*order, *weights, *[
        c for w in weights for c in ((F.col(f"_offset_{w}") + F.col(f"_local_{w}")).alias(f"before_{w}"),
                                     F.col(f"_total_{w}").alias(f"total_{w}"))])


def exclusive_prefix_sum(df: DataFrame, order: Sequence[str], weight: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """The ``order`` keys of ``df`` with ``out``: the sum of whole numbers ``weight`` over all rows before each."""
    return running_sums(df, order, [weight], partitions).select(
        *order, F.col(f"before_{weight}").cast("bigint").alias(out))
