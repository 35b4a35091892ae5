"""Exact similarity join of documents on their sets of word windows.

Two documents are linked when the Jaccard similarity of their sets reaches a
threshold. Candidates come from partitioning the universe of windows:

* Documents fall into bands by set size. Sets that are similar enough differ
  in at most H windows, a number that follows from the band's largest size.
* Each band hashes windows into m segments. With m > H some segment must be
  equal in both sets; its content is the signature both sides index.
* A segment may instead also index its content with any one window deleted.
  It then tolerates one difference and counts twice, so fewer and larger
  segments do. How many of them a band uses is decided by cost: index entries
  against the chance agreements expected from the number of sets in the band.
* Empty segments, and those that hold nothing but windows common to many
  documents, agree without meaning anything. A few segments more than needed
  let most sets leave theirs out; sets with more of them index them all. Which
  windows are common is read off a sample, since it changes only the work.

Sets with equal content are one class from the start. Every class that shares
a signature meets the group's first class. Most such meetings are by chance,
so classes are first compared by bit sketches, which never differ in more bits
than the sets do in windows; a class that can't be similar to any other one
there leaves. The texts of the rest are compared exactly: first with the first
class, then those not yet connected with each other. So groups of near copies
cost about one comparison per member, and no link that changes a component is
lost. Very large groups are split into blocks, for sketches and for texts.
Members that are not connected with the first class after that are split into
blocks of their own, and each of these meets each block of the group in a
separate step, so no step holds more than two blocks.

Defined cases: null texts and texts without words have an empty set and link
with nothing; a text shorter than a window has one window, all of its words;
repeated rows are copies; an empty table stays empty. Only the id and text
columns are read, so other columns' names don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.components import components
from brickyard.llm.fingerprints import chunks, mix, shingle_sets, signed
from brickyard.session import run_dir

BAND_GROWTH = 1.3
# Work of one chance agreement, counted in index entries.
PAIR_COST = 1.0
# Most members and windows of a group that are compared in one step; a window takes 8 bytes.
BLOCK = 20_000
BLOCK_WINDOWS = 8_000_000
# Windows in COMMON of about SAMPLE sampled documents count as common; at most MOST_COMMON of them are used.
SAMPLE = 4_000
COMMON = 8
MOST_COMMON = 100_000
LOW32 = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Band:
    """Sizes low..high; ``segments`` in all, of which the first ``deleting`` also index one-deletions."""

    low: int
    high: int
    segments: int
    deleting: int
    empty_allowed: int


def allocate(number: int, low: int, high: int, percent: int, sets: int, pair_cost: float) -> Band:
    """The cheapest allocation of segments for a band that holds ``sets`` sets."""
    differences = 2 * high * (100 - percent) // (100 + percent)
    best, least = Band(low, high, 0, 0, 0), math.inf
    if not differences:  # only equal sets can link, and those are one class already
        return best
    blank = (differences + 1) * math.exp(-0.8 * low / (differences + 1))  # expected segments without content
    spare = math.ceil(blank + 4 * math.sqrt(blank)) + 2
    deleting = 0
    while 2 * deleting <= differences + 1:
        for empty in (0, spare):
            segments = max(deleting + 1, differences + 1 + empty - deleting)
            size = (low + high) / 2 / segments
            entries = segments + deleting * size
            chance = math.exp(-2 * size) * ((0.05 if empty else 1) * segments + deleting * 2 * size)
            cost = sets * entries + pair_cost * sets * sets / 2 * chance
            if cost < least:
                best, least = Band(low, high, segments, deleting, empty), cost
        deleting = 2 * deleting or 1
    return best


def band_limits(largest: int) -> list[tuple[int, int]]:
    limits, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_GROWTH))
        limits.append((low, high))
        low = high + 1
    return limits


def signatures(sets: np.ndarray, first: np.ndarray, bands: list[Band], percent: int,
               common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of many sets, and for each the number of its set."""
    sizes = np.diff(first)
    telling = ~np.isin(sets, common)
    lows = np.asarray([b.low for b in bands])
    own = np.searchsorted(lows, sizes, "right") - 1
    out, of = [], []
    for step in (0, 1):  # as the larger or an equal partner, and as the smaller one of the next band
        number = own + step
        usable = (sizes > 0) & (number < len(bands))
        number = np.where(usable, number, 0)
        count, deleting, low, allowed = (np.asarray([getattr(b, f) for b in bands], np.int64)[number]
                                         for f in ("segments", "deleting", "low", "empty_allowed"))
        usable &= (count > 0) & ((step == 0) | (100 * sizes >= percent * low))
        count = np.where(usable, count, 0)
        offset = np.cumsum(count) - count
        windows = np.repeat(usable, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[windows]
        token = sets[windows]
        place = (mix(token + np.uint64(7)) >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)
        segment = offset[owner] + place.astype(np.int64)
        total = int(count.sum())
        # Sums of 32-bit halves are exact in floating point, so the order of windows doesn't matter.
        low_half, high_half = token & LOW32, token >> np.uint64(32)
        low_sum = np.bincount(segment, low_half.astype(np.float64), total).astype(np.uint64)
        high_sum = np.bincount(segment, high_half.astype(np.float64), total).astype(np.uint64)
        held = np.bincount(segment[telling[windows]], minlength=total)
        set_of = np.repeat(np.arange(len(sizes)), count)
        at = np.arange(total) - offset[set_of]
        key = mix((number[set_of].astype(np.uint64) << np.uint64(32)) + at.astype(np.uint64))
        content = lambda a, b, k: mix(mix(a + k) + b)
        plain_empty = (held == 0) & (at >= deleting[set_of])
        many_empty = np.bincount(set_of, plain_empty, len(sizes)) > allowed
        index = ~plain_empty | many_empty[set_of]
        out.append(content(low_sum, high_sum, key)[index])
        of.append(set_of[index])
        drop = place.astype(np.int64) < deleting[owner]
        where = segment[drop]
        out.append(content(low_sum[where] - low_half[drop], high_sum[where] - high_half[drop], key[where]))
        of.append(owner[drop])
    return np.concatenate(out), np.concatenate(of)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def class_ids(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per set from all of its windows."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0x5BD1E995)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def sketch(windows: np.ndarray) -> bytes:
    """The parities of some 2 to 4 groups of windows per window; a power of two, 64 at least."""
    groups = 1 << max(6, (2 * len(windows)).bit_length())
    counts = np.bincount((windows & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def with_partner(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be similar to another one, going by their sketches."""
    words = [np.frombuffer(s, np.uint64) for s in sketches]
    lengths = np.asarray([len(w) for w in words])
    found = np.zeros(len(words), bool)
    for length in np.unique(lengths):  # similar sets have sketches of one length, or of twice that
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        table = np.stack([words[i] if lengths[i] == length else words[i][:length] ^ words[i][length:] for i in at])
        own = sizes[at]
        for i in range(len(at)):
            if not found[at[i]]:
                differing = np.bitwise_count(table ^ table[i]).sum(1, dtype=np.int64)
                near = (100 + percent) * differing <= (100 - percent) * (own + own[i])
                near &= 100 * np.minimum(own, own[i]) >= percent * np.maximum(own, own[i])
                found[at[near]] |= near.sum() > 1
    return found


def connect(sets: list[np.ndarray], queries: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets as the complete graph of similar pairs would.

    The first ``queries`` sets are compared with all others, set 0 being the
    one that all have met; the rest only as far as they aren't connected yet.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []

    def link(i: int, j: int) -> None:
        links.append((i, j))
        root[find(j)] = find(i)

    for i in range(1, len(sets)):
        if similar(sets[0], sets[i], percent):
            link(0, i)
    wanted = [i for i in range(1, len(sets)) if find(i) != find(0)] if queries == 1 else range(1, queries)
    if not wanted:
        return links
    # Parities of 1024 groups of windows: two sets differ in at least as many windows as parities.
    parity = np.stack([np.packbits((np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=1024) & 1)
                                   .astype(np.uint8)).view(np.uint64) for s in sets])
    sizes = np.asarray([len(s) for s in sets])
    for i in wanted:
        differing = np.bitwise_count(parity ^ parity[i]).sum(1, dtype=np.int64)
        for j in np.flatnonzero((100 + percent) * differing <= (100 - percent) * (sizes + sizes[i])).tolist():
            if find(i) != find(j) and similar(sets[i], sets[j], percent):
                link(i, j)
    return links


def join(df: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
         pair_cost: float = PAIR_COST, block: int = BLOCK) -> DataFrame:
    """One row per row of ``df``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = df.sparkSession
    folder = run_dir(spark, "jaccard-join")
    docs = df.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def stored(made: DataFrame, name: str) -> DataFrame:
        made.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1).to_pylist()):
                sets, first = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(first)), signed(class_ids(sets, first)),
                     pa.array([sketch(sets[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["doc_id", "n_shingles", "class", "sketch"])

    sized = stored(docs.mapInArrow(classify, "doc_id bigint, n_shingles bigint, class bigint, sketch binary"),
                   "classes")
    # One row per band, and bands grow with the logarithm of the largest text.
    largest = sized.agg(F.max("n_shingles")).first()[0] or 0
    limits = band_limits(largest)
    number = F.lit(0)
    for k, (low, _) in enumerate(limits):
        number = F.when(F.col("n_shingles") >= low, k).otherwise(number) if k else number
    filled = {r["band"]: r["sets"] for r in sized.where("n_shingles > 0").groupBy(number.alias("band"))
              .agg(F.approx_count_distinct("class").alias("sets")).collect()}
    bands = [allocate(k, low, high, percent, filled.get(k, 0) + filled.get(k - 1, 0), pair_cost)
             for k, (low, high) in enumerate(limits)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0).to_pylist()):
                window, times = np.unique(shingle_sets(texts, words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(window), pa.array(times)], ["window", "times"])

    share = min(1.0, SAMPLE / max(1, sized.count()))
    common = np.sort(np.asarray(
        [r[0] for r in docs.select("text").sample(share, seed=3).mapInArrow(tally, "window bigint, times bigint")
         .groupBy("window").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON)
         .orderBy(F.desc("times"), "window").limit(MOST_COMMON).collect()], np.int64).view(np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for _, texts in chunks(batch.column(0).to_pylist()):
                sets, first = shingle_sets(texts, words)
                ids = class_ids(sets, first)
                fresh = np.zeros(len(ids), bool)  # copies within a batch are indexed once
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[fresh]])
                keep = np.repeat(fresh, np.diff(first))
                first = np.concatenate([[0], np.cumsum(np.diff(first)[fresh])])
                found, of = signatures(sets[keep], first, bands, percent, common)
                yield pa.RecordBatch.from_arrays([signed(found), signed(ids[fresh][of])], ["signature", "class"])

    if not bands:
        return sized.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def left() -> pa.RecordBatch:
            classes, sizes, sketches = zip(*held)
            keep = with_partner(list(sketches), np.asarray(sizes), percent)
            rest = [(current[0], c, n) for c, n, k in zip(classes, sizes, keep) if k and c != current[0]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rest)) or [()] * 3],
                                              ["leader", "class", "size"])

        for batch in batches:
            for leader, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (leader, part) != current:
                    if held:
                        yield left()
                    current, held = (leader, part), []
                held.append(row)
        if held:
            yield left()

    by_signature = Window.partitionBy("signature").orderBy("class")
    met = stored(docs.select("text").mapInArrow(index, "signature bigint, class bigint")
                 .withColumn("leader", F.first("class").over(by_signature))
                 .where("class <> leader").select("leader", "class").distinct(), "met")
    counted = met.join(met.groupBy("leader").agg(F.count("*").alias("members")), "leader")
    sketches = sized.where("n_shingles > 0").groupBy("class").agg(F.first("n_shingles").alias("size"),
                                                                  F.first("sketch").alias("sketch"))
    # Groups larger than a block are dealt out as pairs of half blocks, so all members still meet.
    halves = F.when(F.col("members") <= block, 1).otherwise(F.ceil(2 * F.col("members") / block)).cast("int")
    meetings = counted.select("leader", "class", halves.alias("halves"))
    meetings = meetings.unionByName(meetings.select("leader", F.col("leader").alias("class"), "halves").distinct())
    half = F.pmod(F.xxhash64("class", "leader"), F.col("halves"))
    pair = F.least("half", "other") * F.col("halves") + F.greatest("half", "other")
    dealt = (meetings.join(sketches, "class").withColumn("half", half)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("halves") - 1)))
             .where("halves = 1 or other <> half").select("leader", pair.alias("part"), "class", "size", "sketch"))
    met = stored(dealt.repartition("leader", "part").sortWithinPartitions("leader", "part")
                 .mapInArrow(prune, "leader bigint, class bigint, size bigint").distinct(), "candidates")

    # The texts of all classes that met a leader, in blocks; the leader is in each of its blocks.
    one_text = sized.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    needed = F.ceil(F.greatest(F.count("*") / block, F.sum("size") / BLOCK_WINDOWS)).cast("int")
    blocks = met.groupBy("leader").agg(needed.alias("blocks"))
    in_block = F.pmod(F.xxhash64("class", "leader"), F.col("blocks")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    leaders = blocks.select("leader", F.col("leader").alias("class"), every_block.alias("block"), F.lit(0).alias("role"))
    members = met.join(blocks, "leader").select("leader", "class", in_block.alias("block"), F.lit(2).alias("role"))

    def compared(rows: DataFrame, name: str) -> DataFrame:
        texts = rows.join(one_text, "class").join(docs, "doc_id").select("leader", "block", "role", "class", "text")
        return stored(texts.repartition("leader", "block").sortWithinPartitions("leader", "block", "role", "class")
                      .mapInArrow(compare, "a bigint, b bigint"), name)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ids, queries = None, [], [], 0

        def linked() -> pa.RecordBatch:
            found = connect(held, queries, percent)
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                               pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

        for batch in batches:
            leader, part, role, cls = (batch.column(i).to_pylist() for i in range(4))
            for at, texts in chunks(batch.column(4).to_pylist()):
                sets, first = shingle_sets(texts, words)
                own = class_ids(sets, first).view(np.int64)
                for k in range(len(texts)):
                    i = at + k
                    if current != (leader[i], part[i]):
                        if held:
                            yield linked()
                        current, held, ids, queries = (leader[i], part[i]), [], [], 0
                    # Another text under the same id belongs to another class.
                    if own[k] == cls[i] and (not ids or ids[-1] != cls[i]):
                        held.append(sets[first[k]:first[k + 1]].copy())
                        ids.append(cls[i])
                        queries += role[i] < 2
        if held:
            yield linked()

    links = compared(leaders.unionByName(members), "links")
    split = blocks.where("blocks > 1")
    if not split.isEmpty():
        joined = components(links)
        home = joined.select(F.col("node").alias("leader"), F.col("component").alias("home"))
        where = joined.select(F.col("node").alias("class"), "component")
        alone = stored(met.join(split, "leader").join(home, "leader", "left").join(where, "class", "left")
                       .where(~F.col("component").eqNullSafe(F.col("home")) | F.col("home").isNull())
                       .select("leader", "class", "size", "blocks"), "alone")
        # Every block of members that are alone meets every block of the group.
        crowds = split.join(alone.groupBy("leader").agg(needed.alias("crowds")), "leader")
        each = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
        step = (F.col("crowd") * F.col("blocks") + F.col("block")).alias("block")
        in_crowd = F.pmod(F.xxhash64("leader", "class"), F.col("crowds")).cast("int")
        asking = (alone.join(crowds.select("leader", "crowds"), "leader").withColumn("crowd", in_crowd)
                  .withColumn("block", each(F.col("blocks"))).select("leader", "class", step, F.lit(1).alias("role")))
        asked = (members.join(crowds, "leader").withColumn("crowd", each(F.col("crowds")))
                 .select("leader", "class", step, "role"))
        first = crowds.select("leader", F.col("leader").alias("class"), each(F.col("crowds") * F.col("blocks")).alias("block"),
                              F.lit(0).alias("role"))
        links = links.unionByName(compared(first.unionByName(asking).unionByName(asked), "more_links"))

    connected = components(links)
    classes = one_text.join(connected, F.col("class") == F.col("node"), "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("class", "component_id")
    return sized.drop("sketch").join(named, (sized["class"] == named["class"]) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
