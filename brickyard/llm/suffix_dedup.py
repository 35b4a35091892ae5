"""Removes passages that already occur earlier in the corpus, found with suffix arrays.

A byte goes when a string of ``window`` bytes covers it that also starts
earlier: in a document with a smaller id, or sooner in the same one. Strings
are judged on the input, not on what is left, and never cross documents.

Sorting all suffixes of a corpus in one place is impossible, so suffixes that
can be equal are brought together first. In every window the 16-byte string
with the smallest hash is its anchor; equal windows have equal anchors. The
windows that share an anchor overlap and form a segment. Segments with the
same anchor and content are aggregated, within a task before they are
shuffled and across tasks afterwards: all but the earliest repeat it whole.
Anchors with different segments left are where texts run together or part;
their segments are cut from the texts, collected by anchor, and sorted:

* suffixes that are smaller than their successor (or start with a repeated
  byte) are sorted directly,
* all others follow from one scan over the buckets of first bytes,
* adjacent suffixes with a common prefix of a whole window are equal windows,
  and all but the earliest are repeats.

A passage copied into a large part of the corpus leaves a different segment at
its edges in every document, all with one anchor. Beyond ``MOST_SORTED`` of
them they aren't sorted in one place: their windows are dealt out by
fingerprint, and each one's repeats are found in a sorted stream that
remembers only the earliest. So no task holds more than a fixed number of
segments, however often a passage occurs.

Defined cases: null and empty texts keep nothing and lose nothing; texts
shorter than a window stay whole; repeated rows (same id and text) count as
one document and get the same result; an empty table stays empty. Only the id
and text columns are read, so other columns' names don't matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.fingerprints import Spans, chunks, mix, signed
from brickyard.session import run_dir

ANCHOR = 16
SORT_BYTES = 1 << 19
# Different segments of one anchor that are sorted together; each has less than two windows' bytes.
MOST_SORTED = 1000
RANGES = "doc_id bigint, text_key bigint, start int, windows int"
NO_ID = -1 << 63
# A segment to sort has its bytes as piece. A window of a crowded anchor has its fingerprint as content instead, and
# windows already known to repeat an earlier one are marked.
PIECE = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                   ("start", pa.int32()), ("windows", pa.int32()), ("repeat", pa.bool_()), ("piece", pa.binary())])


def segments(data: np.ndarray, text_ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and number of windows of each segment of texts laid end to end.

    ``text_ends`` are the ends of the texts, each followed by one other byte.
    """
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none.view(np.uint64), none.view(np.uint64), none, none
    spans = Spans(data)
    width = window - ANCHOR + 1
    hashes = (spans.sums[ANCHOR:] - spans.sums[:-ANCHOR]) * spans.inverse[:len(data) - ANCHOR + 1]
    hashes = mix(hashes)
    # The position in the lower half breaks ties by order, so that the anchor depends on the window only.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if rest := width - reach:
        least = np.minimum(least[:-rest], least[rest:])
    change = np.zeros(len(data) + 2, np.int8)
    starts = np.concatenate([[0], text_ends[:-1] + 1])
    long = text_ends - starts >= window
    change[starts[long]] += 1
    change[text_ends[long] - window + 1] -= 1
    inside = np.cumsum(change[:len(least)]).astype(bool)
    new = inside & np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]])
    start = np.flatnonzero(new)
    stop = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside) + 1
    anchor = hashes[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return anchor, spans.fingerprint(start, stop + window - 1), start, stop - start


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ordered = keys[order]
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def blocks(window: int) -> list[int]:
    """Where 16-byte blocks begin that cover a window."""
    return [*range(0, window - 16, 16), window - 16]


def block_ranks(data: np.ndarray, window: int) -> np.ndarray:
    """Rank of the 16 bytes at each position (zeros after the end)."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(window + 32, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n + window + 16]
    eight = dense_ranks(np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64))
    return dense_ranks(eight[:n + window] << 32 | eight[8:n + window + 8])


def suffix_array(data: np.ndarray, window: int, ranks: np.ndarray) -> np.ndarray:
    """All suffixes of ``data`` in the order of at least their first ``window`` bytes, by two-stage sorting."""
    n = len(data)
    following = np.concatenate([data[1:], np.zeros(1, np.uint8)])
    direct = np.flatnonzero(data <= following)
    # First stage: compare 16-byte blocks, as many at once as fit into a number.
    bits = max(int(ranks.max()), len(direct)).bit_length()
    key, used = ranks[direct], bits
    for at in blocks(window)[1:]:
        if used + bits > 63:
            key, used = dense_ranks(key), bits
        key, used = key << bits | ranks[direct + at], used + bits
    direct = direct[np.argsort(key)]
    # Second stage: a bucket holds the suffixes with one first byte, those still to come before the sorted ones.
    counts = np.bincount(data, minlength=256)
    ends = np.cumsum(counts)
    next_free = ends - counts
    sorted_counts = np.bincount(data[direct], minlength=256)
    order = np.empty(n, np.int64)
    order[np.repeat(ends - np.cumsum(sorted_counts), sorted_counts) + np.arange(len(direct))] = direct
    if n and data[-1]:  # the last suffix is larger than the empty one after it
        order[next_free[data[-1]]] = n - 1
        next_free[data[-1]] += 1
    for byte in np.flatnonzero(counts):
        before = order[ends[byte] - counts[byte]:ends[byte]] - 1
        before = before[before >= 0]
        before = before[data[before] > byte]
        bucket = data[before]
        before = before[np.argsort(bucket, kind="stable")]
        added = np.bincount(bucket, minlength=256)
        order[np.repeat(next_free - (np.cumsum(added) - added), added) + np.arange(len(before))] = before
        next_free += added
    return order


def repeats(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that also occur earlier: number of the piece, first window in it, number of windows."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.asarray([len(p) for p in pieces])
    offsets = np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(pieces)), lengths)
    within = np.arange(len(data)) - offsets[piece]
    ranks = block_ranks(data, window)
    order = suffix_array(data, window, ranks)
    order = order[within[order] + window <= lengths[piece[order]]]
    equal = np.ones(len(order) - 1, bool)
    for at in blocks(window):  # common prefix of neighbours, block by block
        equal &= ranks[order[1:] + at] == ranks[order[:-1] + at]
    group = np.flatnonzero(np.concatenate([[True], ~equal]))
    place = dense_ranks(docs)[piece] << 32 | (starts[piece] + within)
    first = np.repeat(np.minimum.reduceat(place[order], group), np.diff([*group, len(order)]))
    later = np.zeros(len(data) + 1, bool)
    later[order] = place[order] > first
    edge = later[:-1] & np.concatenate([[True], ~later[:-2] | (within[1:] == 0)])
    run = np.flatnonzero(edge)
    stop = np.flatnonzero(later[:-1] & (~later[1:] | np.concatenate([within[1:] == 0, [True]]))) + 1
    yield from zip(piece[run].tolist(), within[run].tolist(), (stop - run).tolist())


def single_windows(segments: list[tuple], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of segments (anchor, document, text key, start, bytes) as rows of ``PIECE``.

    Of windows that are equal here only the earliest needs a partner elsewhere; runs of the others are repeats.
    """
    segments = sorted(segments, key=lambda s: (s[1], s[3]))
    for at, pieces in chunks([s[4] for s in segments]):
        anchor, doc, key, start = (np.asarray(c, np.int64) for c in list(zip(*segments[at:at + len(pieces)]))[:4])
        lengths = np.asarray([len(p) for p in pieces])
        counts = lengths - window + 1
        of = np.repeat(np.arange(len(pieces)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = (np.cumsum(lengths) - lengths)[of] + within
        content = Spans(np.frombuffer(b"".join(pieces), np.uint8)).fingerprint(begin, begin + window)
        _, first, group = np.unique(mix(anchor.view(np.uint64))[of] ^ content, return_index=True, return_inverse=True)
        leader, place = first[group], start[of] + within
        later = (doc[of] != doc[of[leader]]) | (place != place[leader])
        opens = later & ((within == 0) | ~np.concatenate([[False], later[:-1]]))
        closes = later & ((within == counts[of] - 1) | ~np.concatenate([later[1:], [False]]))
        run = np.flatnonzero(opens)
        rows = np.concatenate([first, run])
        windows = np.concatenate([np.ones(len(first), np.int64), np.flatnonzero(closes) + 1 - run])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[of[rows]]), signed(content[rows]), pa.array(doc[of[rows]]), pa.array(key[of[rows]]),
             pa.array(place[rows], pa.int32()), pa.array(windows, pa.int32()),
             pa.array(np.arange(len(rows)) >= len(first)), pa.nulls(len(rows), pa.binary())], schema=PIECE)


def dedup(df: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 100,
          carry: Sequence[str] = (), whole_characters: bool = False, most_sorted: int = MOST_SORTED) -> DataFrame:
    """One row per row of ``df``: ``doc_id``, ``n_bytes``, the ``removed`` spans (start and end byte, maximal and in
    order) and the ``kept`` bytes.

    Columns named in ``carry`` come along as fields of the struct ``row``. With ``whole_characters`` a character of
    which some bytes go is removed whole, so that what is kept is valid text.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"the window must have {2 * ANCHOR} bytes or more")
    spark = df.sparkSession
    folder = run_dir(spark, "suffix-dedup")
    docs = df.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                     F.col(text).cast("binary").alias("text"),
                     (F.struct(*carry) if carry else F.lit(True)).alias("row"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            texts = batch.column(1).take(pa.array(order)).to_pylist()
            for at, held in chunks(texts):
                own = ids[order[at:at + len(held)]]
                text_ends = np.cumsum([len(t) + 1 for t in held]) - 1
                anchor, content, start, windows = segments(
                    np.frombuffer(b"\0".join([*held, b""]), np.uint8), text_ends, window)
                of = np.searchsorted(text_ends, start)
                keys = np.asarray([zlib.crc32(t) for t in held], np.int64)
                # Copies within these texts: all but the first repeat it.
                both = mix(anchor) ^ content
                same = np.argsort(both, kind="stable")
                first = np.concatenate([[True], both[same][1:] != both[same][:-1]]) if len(same) else same.astype(bool)
                leader = same[np.maximum.accumulate(np.where(first, np.arange(len(same)), 0))]
                start = start - np.concatenate([[0], text_ends + 1])[of]
                moved = (own[of[same]] != own[of[leader]]) | (start[same] != start[leader])
                repeat = np.zeros(len(same), bool)
                repeat[same] = ~first & moved
                keep = np.zeros(len(same), bool)
                keep[same] = first | moved
                # A repeat needs no partner any more; its own place is as good a key as any.
                anchor = np.where(repeat, mix(both + np.arange(len(both), dtype=np.uint64)), anchor)
                yield pa.RecordBatch.from_arrays(
                    [signed(anchor[keep]), signed(content[keep]), pa.array(own[of][keep]), pa.array(keys[of][keep]),
                     pa.array(start[keep], pa.int32()), pa.array(windows[keep], pa.int32()), pa.array(repeat[keep])],
                    ["anchor", "content", "doc_id", "text_key", "start", "windows", "repeat"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort, crowded = [], []
            for doc, raw, wanted in zip(*(batch.column(i) for i in (0, 1, 3))):
                doc, raw = doc.as_py(), raw.as_py() or b""
                key = zlib.crc32(raw)
                for w in wanted.as_py():
                    if w["text_key"] == key:
                        piece = raw[w["start"]:w["start"] + w["windows"] + window - 1]
                        (crowded if w["crowded"] else sort).append((w["anchor"], doc, key, w["start"], piece))
            if sort:
                anchor, doc, key, start, pieces = zip(*sort)
                columns = [anchor, [0] * len(sort), doc, key, start, [len(p) - window + 1 for p in pieces],
                           [False] * len(sort), pieces]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types)], schema=PIECE)
            yield from single_windows(crowded, window)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        earliest = None

        def as_ranges(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                              ["doc_id", "text_key", "start", "windows"])

        def found_repeats() -> pa.RecordBatch:
            _, doc, key, start, pieces = zip(*held)
            return as_ranges([(doc[p], key[p], start[p] + at, n)
                              for p, at, n in repeats(list(pieces), np.asarray(doc), np.asarray(start), window)])

        for batch in batches:
            known = []
            for anchor, content, doc, key, start, windows, repeat, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if piece is None:
                    if not repeat and (earliest is None or earliest[:2] != (anchor, content)):
                        earliest = anchor, content, doc, start
                    elif repeat or earliest[2:] != (doc, start):
                        known.append((doc, key, start, windows))
                    continue
                if size >= SORT_BYTES and held[-1][0] != anchor:
                    yield found_repeats()
                    held, size = [], 0
                held.append((anchor, doc, key, start, piece))
                size += len(piece)
            if known:
                yield as_ranges(known)
        if held:
            yield found_repeats()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, ranges in zip(batch.column(1), batch.column(3)):
                raw = raw.as_py() or b""
                key = zlib.crc32(raw)
                own = [(r["start"], r["start"] + r["windows"] + window - 1) for r in ranges.as_py() or ()
                       if r["text_key"] == key]
                spans: list[list[int]] = []
                for start, end in sorted(own):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                if whole_characters:
                    for span in spans:
                        while span[0] and raw[span[0]] & 0xC0 == 0x80:
                            span[0] -= 1
                        while span[1] < len(raw) and raw[span[1]] & 0xC0 == 0x80:
                            span[1] += 1
                edges = [0, *(e for span in spans for e in span), len(raw)]
                rows.append((len(raw), [{"start": a, "end": b} for a, b in spans],
                             b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            if rows:
                n, removed, kept = zip(*rows)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary()),
                     batch.column(2)], ["doc_id", "n_bytes", "removed", "kept", "row"])

    same_content = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    same_anchor = Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    (docs.drop("row").mapInArrow(find, f"anchor bigint, content bigint, {RANGES}, repeat boolean")
     .repartition("anchor")
     .withColumn("first", F.first(place).over(same_content))
     .withColumn("repeat", F.col("repeat") | (place > F.col("first")))
     .withColumns({"differs": F.min("content").over(same_anchor) < F.max("content").over(same_anchor),
                   "crowded": F.count_if(~F.col("repeat")).over(same_anchor) > most_sorted})
     .where("repeat or differs")
     .select("anchor", "doc_id", "text_key", "start", "windows", "repeat", "crowded")
     .write.mode("overwrite").parquet(f"{folder}/marks"))
    marks = spark.read.parquet(f"{folder}/marks")

    # Both joins read the same shuffled texts.
    wanted = marks.where("not repeat").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "text_key", "start", "windows", "crowded")).alias("wanted"))
    repeated = (docs.join(wanted, "doc_id").select("doc_id", "text", "row", "wanted")
                .mapInArrow(cut, f"anchor bigint, content bigint, {RANGES}, repeat boolean, piece binary")
                .repartition("anchor", "content").sortWithinPartitions("anchor", "content", "doc_id", "start")
                .mapInArrow(compare, RANGES))
    ranges = marks.where("repeat").select(*repeated.columns).unionByName(repeated).groupBy("doc_id").agg(
        F.collect_list(F.struct("text_key", "start", "windows")).alias("ranges"))
    done = docs.join(ranges, "doc_id", "left").select("doc_id", "text", "row", "ranges").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, "
                f"row {docs.schema['row'].dataType.simpleString()}")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))).drop(*() if carry else ("row",))
