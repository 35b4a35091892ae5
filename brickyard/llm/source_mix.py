"""Mixes documents so that sources, languages and topics reach target shares of all tokens.

Targets flatten the given shares: a share s counts as s ** FLATTEN, scaled to
sum to one, so large groups shrink and small ones grow. Iterative proportional
fitting finds one factor per source, language and topic whose product, as a
weight on each document, meets all three sets of targets at once. Documents
are then drawn: a weight of 2.3 means two copies and a third with a chance of
0.3, decided by a hash of the document, so a rerun draws the same ones.

Sources may be many, so their factors stay in Spark, with one row per source;
languages and topics are few, and their factors go through the driver.
Documents with equal labels are added up before they are shuffled.

Topics are clusters of hashed word counts. Their centres start from about SAMPLE
documents and are then moved by sums over all documents until they stay where
they are; every document gets the topic it is nearest to.

Defined cases: null and empty texts have no tokens, topic 0 and the weight of
their labels; a null source or language is a label of its own; repeated rows
are drawn alike; an empty table stays empty; all other columns are kept, and
those named like an output are replaced.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.fingerprints import IS_SPACE, Spans, chunks
from brickyard.llm.vector_links import centroids, nearest
from brickyard.session import run_dir

FLATTEN = 0.7
TOPICS = 8
WIDTH = 64
SAMPLE = 5_000
# Targets are met within this share of all tokens, and centres are final when none moves further.
CLOSE = 1e-3
SETTLED = 0.02


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of hashed word counts, and the number of words, of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.diff(np.concatenate([[False], ~IS_SPACE[data], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    own = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    place = (Spans(data).fingerprint(starts, ends) % np.uint64(WIDTH)).astype(np.int64)
    counts = np.bincount(own * WIDTH + place, minlength=len(texts) * WIDTH).reshape(-1, WIDTH)
    vectors = np.sqrt(counts)
    return vectors / np.maximum(1, np.sqrt(counts.sum(1, keepdims=True))), counts.sum(1)


def fit_topics(df: DataFrame, text: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """Topic centres of all texts, found from a random sample of about ``sample`` texts and refined over all.

    Texts are read once; their word counts, 256 bytes each, are stored in the
    shared folder for the passes over them. A pass returns one sum per centre.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, held in chunks(batch.column(0).to_pylist()):
                made = word_counts(held)[0].astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in made], pa.binary())], ["vector"])

    stored = f"{run_dir(df.sparkSession, 'topics')}/vectors"
    df.select(F.col(text).cast("binary")).where(F.length(text) > 0).mapInArrow(vectors, "vector binary") \
        .write.mode("overwrite").parquet(stored)
    rows = df.sparkSession.read.parquet(stored)
    unpacked = lambda column: np.frombuffer(b"".join(column), np.float32).reshape(-1, WIDTH).astype(np.float64)
    found = rows.sample(min(1.0, sample / max(1, rows.count())), seed=5).collect() or rows.limit(1).collect()
    if not found:
        return np.zeros((1, WIDTH))
    centres, moved = centroids(unpacked([r[0] for r in found]), TOPICS), np.inf
    while moved > SETTLED:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centres), WIDTH + 1))
            for batch in batches:
                if batch.num_rows:
                    x = unpacked(batch.column(0).to_pylist())
                    np.add.at(sums, nearest(x, centres)[:, 0], np.column_stack([x, np.ones(len(x))]))
            place = np.arange(sums.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "sum"])

        sums = np.zeros(len(centres) * (WIDTH + 1))
        for place, value in rows.mapInArrow(add, "place bigint, sum double").groupBy("place").sum("sum").collect():
            sums[place] = value
        sums = sums.reshape(len(centres), -1)
        size = sums[:, -1:]
        refined = np.where(size > 0, sums[:, :-1] / np.maximum(size, 1), centres)
        moved, centres = np.sqrt(((refined - centres) ** 2).sum(1)).max(), refined
    return centres


def label(df: DataFrame, centres: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with each text's ``topic`` and number of ``tokens`` (words)."""
    kind = pa.struct([("topic", pa.int32()), ("tokens", pa.int64())])

    @F.arrow_udf("struct<topic: int, tokens: bigint>")
    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [pa.array([], kind)]
            for _, held in chunks(batch.to_pylist()):
                vectors, tokens = word_counts(held)
                topic = np.where(tokens > 0, nearest(vectors, centres)[:, 0], 0)
                done.append(pa.StructArray.from_arrays([pa.array(topic, pa.int32()), pa.array(tokens, pa.int64())],
                                                       fields=list(kind)))
            yield pa.concat_arrays(done)

    return df.withColumn("_labels", labels.asNondeterministic()(F.col(text).cast("binary"))).withColumns(
        {c: F.col("_labels")[c] for c in ("topic", "tokens")}).drop("_labels")


def targets(tokens: np.ndarray) -> np.ndarray:
    """Token counts that add up to the same total in flattened shares."""
    flat = np.where(tokens > 0, tokens, 0.0) ** FLATTEN * (tokens > 0)
    return flat * tokens.sum() / max(flat.sum(), 1e-300)


def rake(labelled: DataFrame) -> DataFrame:
    """The ``weight`` of each ``source``, ``lang`` and ``topic`` that occur together.

    Rounds go on until all targets are met, or until three in a row bring them
    no closer; then a warning tells how far off they are.
    """
    spark = labelled.sparkSession
    folder = run_dir(spark, "source-mix")
    cells = labelled.groupBy("source", "lang", "topic").agg(F.sum("tokens").cast("double").alias("tokens"))
    cells.write.mode("overwrite").parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    # A row per pair of language and topic.
    pairs = {(r[0], r[1]): n for n, r in enumerate(cells.select("lang", "topic").distinct().collect())}
    langs, topics = (np.unique([repr(p[k]) for p in pairs], return_inverse=True)[1] for k in range(2))
    table = spark.createDataFrame([(n, *p) for p, n in pairs.items()], "pair int, lang string, topic int")
    same = cells["lang"].eqNullSafe(table["lang"]) & cells["topic"].eqNullSafe(table["topic"])
    (cells.join(table, same).groupBy("source").agg(
        F.collect_list("pair").alias("pairs"), F.collect_list("tokens").alias("tokens"))
     .write.mode("overwrite").parquet(f"{folder}/sources"))
    sources = spark.read.parquet(f"{folder}/sources").select("pairs", "tokens", "source")
    total = F.aggregate("tokens", F.lit(0.0), lambda a, b: a + b)
    scale = sources.agg(F.sum(total) / F.sum(F.pow(total, F.lit(FLATTEN)))).first()[0] or 0.0

    def weighted(factors: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Pair, tokens and weight of each cell, given the factors of pairs; a source's own factor follows."""
        sizes = np.diff(batch.column(0).offsets.to_numpy())
        pair, tokens = (batch.column(k).flatten().to_numpy() for k in range(2))
        source = np.repeat(np.arange(len(sizes)), sizes)
        have = np.bincount(source, tokens, len(sizes))
        reached = np.bincount(source, tokens * factors[pair], len(sizes))
        own = np.where(reached > 0, scale * have ** FLATTEN / np.maximum(reached, 1e-300), 1.0)
        return pair, tokens, own[source] * factors[pair]

    def by_pair(factors: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair, tokens, weight = weighted(factors, batch)
                sums = np.bincount(pair, tokens * weight, len(factors))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(factors))), pa.array(sums)], ["pair", "sum"])

        found = np.zeros(len(factors))
        for n, value in sources.mapInArrow(add, "pair bigint, sum double").groupBy("pair").sum("sum").collect():
            found[n] = value
        return found

    factors = np.ones(len(pairs))
    given = np.zeros(len(pairs))
    for r in cells.groupBy("lang", "topic").agg(F.sum("tokens")).collect():
        given[pairs[r[0], r[1]]] = r[2]
    sides = [(side, targets(np.bincount(side, given))) for side in (langs, topics)]
    gap, missed = np.inf, 0
    while pairs:
        reached = by_pair(factors)
        before, gap = gap, max(np.abs(np.bincount(side, reached) - want).max() for side, want in sides)
        if gap <= CLOSE * given.sum():
            break
        # Where languages and topics hardly mix, no weights can meet both targets; the closest ones are used.
        missed = missed + 1 if gap > 0.99 * before else 0
        if missed == 3:
            warnings.warn(f"target shares are missed by up to {gap / given.sum():.1%} of all tokens")
            break
        for _ in range(20):
            for side, want in sides:
                now = np.bincount(side, reached)
                step = np.where(now > 0, want / np.maximum(now, 1e-300), 1.0)[side]
                reached, factors = reached * step, factors * step

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, _, weight = weighted(factors, batch)
            source = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(0).offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(source)), pa.array(pair, pa.int32()), pa.array(weight)],
                ["source", "pair", "weight"])

    return sources.mapInArrow(final, "source string, pair int, weight double").join(table, "pair").drop("pair")


def mix(df: DataFrame, id_column: str = "doc_id", seed: int = 23) -> DataFrame:
    """``df``, which has source, lang, topic and tokens, with each row's ``weight`` and drawn number of ``copies``."""
    weights = rake(df).select(*(F.col(c).alias(f"_{c}") for c in ("source", "lang", "topic", "weight")))
    same = [df[c].eqNullSafe(weights[f"_{c}"]) for c in ("source", "lang", "topic")]
    chance = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (df.drop("weight", "copies").join(weights, same, "left")
            .withColumn("weight", F.coalesce("_weight", F.lit(1.0)))
            .withColumn("copies", F.floor(F.col("weight") + chance).cast("int"))
            .drop("_source", "_lang", "_topic", "_weight"))
