"""Connected components of a graph given as links, by randomised contraction.

In each round every node moves to the neighbour (or itself) that comes first
in a fresh random order, and links follow their ends. Links inside a merged
node vanish, so the graph shrinks by a constant share a round whatever its
shape, and long chains take no longer than stars. Moves are aggregated before
they are shuffled, so a node with very many links does not fill one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that has a link in ``links`` (bigint columns ``a`` and ``b``).

    The component is an arbitrary member, the same for all of them. Loops and
    repeated links are allowed. Each round is stored in the shared folder,
    which also keeps lost executors from repeating earlier rounds.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links.where("a <> b").distinct(), "links0")
    moves = []
    while not links.isEmpty():
        n = len(moves)
        both = links.unionAll(links.select("b", "a")).toDF("node", "other")
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(n)).alias("rank"), F.col(c).alias("node"))
        moves.append(stored(both.groupBy("node").agg(
            F.least(F.min(order("other")), F.min(order("node")))["node"].alias("to")), f"moves{n}"))
        a, b = (moves[n].select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        links = stored(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                       .where("a <> b").distinct(), f"links{n + 1}")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def then(found: DataFrame, move: DataFrame) -> DataFrame:
        return found.join(move.select(F.col("node").alias("at"), "to"), F.col("component") == F.col("at"), "left") \
            .select("node", F.coalesce("to", "component").alias("component"))

    return reduce(then, moves[1:], moves[0].withColumnRenamed("to", "component"))
