"""Links embeddings whose cosine reaches a threshold, through a product-quantised index.

Unit vectors are put into inverted lists by their nearest coarse centroid, and
what is left after subtracting it is coded with one codebook per subspace. A
coarse centroid joins one of ``k`` first halves with one of ``k`` second halves, so
k * k lists need only 2 * k fitted halves. Their number grows with the table,
which keeps lists short, while what is fitted and sent to every task stays small. A
query probes the lists with the nearest centroids. There a table of distances
from the query to all codes gives its distance to every stored code by
look-ups and sums. Each entry also knows its own coding error, so an entry is
passed over only if the triangle inequality rules it out; the rest is compared
exactly in double precision. Links can thus be missed only in lists that were
not probed, and the recall of the probes is covered by a test.

Centroids and codebooks are fitted on at most ``SAMPLE`` vectors; every vector
is indexed and queried. Equal vectors are indexed once and counted as often as
they occur. Long lists are compared block by block in separate tasks, and a
task returns counts and the few links that hold its groups together, never
all pairs.

Defined cases: vectors that are null, all zero, of another length than most,
or hold null or non-finite components link with nothing; repeated rows (same
id and vector) are one vector; an empty table stays empty. Labels and other
columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.components import components
from brickyard.session import run_dir

SAMPLE = 20_000
SUBSPACE = 4
CODES = 256
# Share of neighbours just at the threshold whose list is to be probed, and the most lists tried to find out.
RECALL, MOST_PROBES = 0.98, 2_048
BLOCK = 4_000
# Vectors a list holds on average in a large table.
LIST_SIZE = 1_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; dividing by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def nearest(x: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Numbers of the ``count`` nearest centres for each row, nearest first."""
    distance = (centres ** 2).sum(1) - 2 * x @ centres.T
    if count == 1:
        return distance.argmin(1)[:, None]
    found = np.argpartition(distance, count - 1, 1)[:, :count]
    return np.take_along_axis(found, np.take_along_axis(distance, found, 1).argsort(1), 1)


def centroids(x: np.ndarray, count: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """Lloyd's algorithm from randomly chosen rows; centres that lose all rows stay where they are."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(x, centres)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        for sum_, column in zip(sums.T, x.T):
            sum_[:] = np.bincount(own, column, len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    halves: tuple[np.ndarray, np.ndarray]  # centroids of the first and of the second half of a vector
    books: np.ndarray  # subspaces x codes x width

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Quantiser:
        count, middle = math.ceil(lists ** 0.5), x.shape[1] // 2
        made = cls((centroids(x[:, :middle], count), centroids(x[:, middle:], count)), np.zeros((0, 0, 0)))
        rest = cls.split(x - made.centre(made.lists(x, 1)[:, 0]))
        made.books = np.stack([centroids(rest[:, s], CODES, rounds=5) for s in range(rest.shape[1])])
        return made

    def lists(self, x: np.ndarray, count: int) -> np.ndarray:
        """Numbers of the ``count`` lists with the nearest centroids for each row, nearest first."""
        first, second = self.halves
        parts = x[:, :first.shape[1]], x[:, first.shape[1]:]
        near = [nearest(part, half, min(count, len(half))) for part, half in zip(parts, self.halves)]
        far = [((part[:, None] - half[own]) ** 2).sum(2) for part, half, own in zip(parts, self.halves, near)]
        number = (near[0][:, :, None] * len(second) + near[1][:, None]).reshape(len(x), -1)
        order = (far[0][:, :, None] + far[1][:, None]).reshape(len(x), -1).argsort(1, kind="stable")[:, :count]
        return np.take_along_axis(number, order, 1)

    def centre(self, lists: np.ndarray) -> np.ndarray:
        first, second = self.halves
        return np.concatenate([first[lists // len(second)], second[lists % len(second)]], 1)

    def probes(self, x: np.ndarray, least: float, seed: int = 13) -> int:
        """How many lists a query has to probe to meet neighbours at a cosine of ``least``, tried out on rows of ``x``."""
        x = x[:500]
        away = np.random.default_rng(seed).normal(size=x.shape)
        away = unit(away - (away * x).sum(1, keepdims=True) * x + 1e-12)
        own = self.lists(least * x + (1 - least ** 2) ** 0.5 * away, 1)
        hit = np.concatenate([self.lists(part, MOST_PROBES) for part in np.array_split(x, -(-len(x) // 25))]) == own
        return int(np.quantile(np.where(hit.any(1), hit.argmax(1), hit.shape[1] - 1), RECALL, method="higher")) + 1

    @staticmethod
    def split(x: np.ndarray) -> np.ndarray:
        """Rows as subspaces, filled up with zeros."""
        return np.pad(x, ((0, 0), (0, -x.shape[1] % SUBSPACE))).reshape(len(x), -1, SUBSPACE)

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per subspace and the distance between each row and what its codes stand for."""
        rest = self.split(x - self.centre(lists))
        codes = np.stack([nearest(rest[:, s], book)[:, 0] for s, book in enumerate(self.books)], 1)
        coded = self.books[np.arange(len(self.books)), codes]
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum((1, 2)))

    def table(self, query: np.ndarray, number: int) -> np.ndarray:
        """Squared distances from a query to every code of every subspace in one list."""
        rest = self.split(query - self.centre(np.asarray([number])))[0]
        return ((self.books - rest[:, None]) ** 2).sum(2)


def link(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", least: float = 0.9,
         block: int = BLOCK) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (the vector is the smallest of its component)."""
    spark = df.sparkSession
    folder = run_dir(spark, "vector-links")

    def stored(made: DataFrame, name: str) -> DataFrame:
        made.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = df.select(F.col(id_column).cast("bigint").alias("vec_id"),
                     F.col(vector).cast("array<double>").alias("vector")).distinct()
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda v: v != 0), F.lit(False))
    usual = rows.where(sound).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = sound & (F.size("vector") == usual["size"]) if usual else F.lit(False)
    unusable = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not usual:
        return unusable
    classes = stored(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("class"), F.count("*").alias("times")), "classes")
    total = classes.count()
    sample = unit(np.asarray([r[0] for r in classes.orderBy(F.xxhash64("class"), "class").limit(SAMPLE)
                              .select("vector").collect()]))
    quantiser = Quantiser.fit(sample, max(math.isqrt(total), total // LIST_SIZE))
    probes = quantiser.probes(sample, least)
    reach = (2 - 2 * least) ** 0.5

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1))
            near = quantiser.lists(x, probes)
            codes, error = quantiser.encode(x, near[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())),
                 pa.array([c.tobytes() for c in codes]), pa.array(error), pa.array([v.tobytes() for v in x])],
                ["class", "times", "lists", "codes", "error", "unit"])

    placed = stored(classes.select("vector", "class", "times").mapInArrow(
        place, "class bigint, times bigint, lists array<int>, codes binary, error double, unit binary"), "placed")
    # Lists longer than a block are dealt out; how many blocks those have is looked up with a join.
    first = F.col("lists")[0].alias("list")
    crowded = placed.groupBy(first).count().where(F.col("count") > block).select(
        "list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, entries, ready = None, [], None
        kinds = [pa.int64()] * 3

        def counted() -> pa.RecordBatch:
            ids, back = ready[0], ready[6]
            hit = np.flatnonzero(back)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(ids[hit]), pa.array(back[hit])], ["a", "b", "links"])

        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for number, part, other, stored_row, cls, times, near, codes, error, vector_bytes in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if current != (number, part, other):
                    if ready:
                        yield counted()
                    current, entries, ready = (number, part, other), [], None
                if stored_row == 0:
                    entries.append((cls, times, near, codes, error, vector_bytes))
                    continue
                if not entries:
                    continue
                if ready is None:
                    ids, counts, theirs, held, errors, vectors = zip(*entries)
                    ready = (np.asarray(ids), np.asarray(counts), np.asarray(theirs),
                             np.frombuffer(b"".join(held), np.uint8).reshape(len(ids), -1).astype(np.int64),
                             np.asarray(errors), np.frombuffer(b"".join(vectors)).reshape(len(ids), -1),
                             np.zeros(len(ids), np.int64), np.arange(len(ids)))
                ids, counts, theirs, held, errors, vectors, back, group = ready
                query = np.frombuffer(vector_bytes)
                table = quantiser.table(query, number)
                distance = np.sqrt(table[np.arange(len(table)), held].sum(1))
                close = np.flatnonzero((distance <= reach + errors + 1e-9) & (ids != cls))
                close = close[vectors[close] @ query >= least]
                if not len(close):
                    continue
                # Entries that don't probe this query's own list learn of the link here.
                unaware = close[(theirs[close] != near[0]).all(1)]
                back[unaware] += times
                _, first = np.unique(group[close], return_index=True)
                out += [(cls, int(ids[i]), 0) for i in close[first]]
                out.append((cls, cls, int(counts[close].sum())))
                if len(first) > 1:
                    group[np.isin(group, group[close])] = group[close[0]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["a", "b", "links"])
        if ready:
            yield counted()

    def dealt(rows: DataFrame, salt: int, own: str, others: str) -> DataFrame:
        """Each row in its own block of its list, as often as the list has blocks to meet it."""
        blocks = F.coalesce("blocks", F.lit(1))
        return rows.join(crowded, "list", "left").withColumns(
            {own: F.pmod(F.xxhash64("class", F.lit(salt)), blocks).cast("int"),
             others: F.explode(F.sequence(F.lit(0), blocks - 1))})

    columns = ["list", "part", "other", "asks", "class", "times", "lists", "codes", "error", "unit"]
    index = dealt(placed.withColumn("list", F.col("lists")[0]), 1, "part", "other")
    queries = dealt(placed.withColumn("list", F.explode("lists")), 2, "other", "part")
    found = stored(index.withColumn("asks", F.lit(0)).select(columns)
                   .unionByName(queries.withColumn("asks", F.lit(1)).select(columns))
                   .repartition("list", "part", "other").sortWithinPartitions("list", "part", "other", "asks")
                   .mapInArrow(compare, "a bigint, b bigint, links bigint"), "found")

    linked = found.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("others"))
    group = components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "class")
    smallest = group.groupBy("component").agg(F.min("class").alias("component_id"))
    known = (classes.join(linked, "class", "left").join(group.join(smallest, "component"), "class", "left")
             .select("vector", F.col("class"), (F.coalesce("others", F.lit(0)) + F.col("times") - 1).alias("links"),
                     F.coalesce("component_id", "class").alias("smallest")))
    # Vectors that can't be used are not joined, as all would have the same key.
    return rows.where(usable).join(known, "vector").select(
        "vec_id", F.col("links").cast("bigint").alias("n_links"), F.col("smallest").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))).unionByName(unusable)
