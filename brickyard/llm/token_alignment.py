"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes. Where a token of either ends at the
same byte is a shared cut, and the cuts part the text into the smallest groups
of tokens that correspond. They are found by divide and conquer: look for the
shared end nearest to the middle of an interval by bisecting the other
sequence's ends, split there, go on with both halves, and keep an interval
without a cut as a group.

An interval between two single spaces is solved alike wherever it stands, as
no token of either vocabulary reaches over such a space. So texts are first cut
there, and the groups of an interval that was met before are taken from memory.
The memory is emptied when full, which costs time but changes nothing.

How strongly two tokens belong together is told by the number of documents that
hold them linked, that is, with overlapping bytes somewhere.

Defined cases: a null or empty text has no tokens; neither has a text whose
tokens don't spell it out again in both tokenizers. Strings of special tokens
are plain text. Repeated rows are documents of their own; an empty table stays
empty. Other columns are not read.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from brickyard.llm.byte_bpe import SPLIT_PATTERN

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Limits of a task's memory: intervals known at once, links and characters in them, and text worked on at a time.
REMEMBERED, REMEMBERED_LINKS, REMEMBERED_CHARS, STEP_CHARS = 400_000, 8_000_000, 40_000_000, 1_000_000
# Linked pairs whose counts every task holds, 20 bytes each; rarer pairs are looked up with a join.
FREQUENT_PAIRS = 200_000

SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
          "links array<struct<a:int,b:int,times:int>>")


def nearest_shared(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval the token of the first sequence in ``low`` to ``high`` - 1 that ends where one of the second
    does and is nearest to the middle; -1 without one.

    The second sequence's ends are bisected for the ends around the middle, ever further out where none is shared.
    """
    middle, found, reach = (low + high) // 2, np.full(len(low), -1), 0
    left = np.arange(len(low))
    while left.size:
        start, stop = np.maximum(low[left], middle[left] - reach), np.minimum(high[left], middle[left] + reach + 1)
        width = stop - start
        first = np.cumsum(width) - width
        at = np.arange(width.sum()) + np.repeat(start - first, width)
        away = at - np.repeat(middle[left], width)
        shared = ends_b[np.searchsorted(ends_b, ends_a[at])] == ends_a[at]
        nearest = np.minimum.reduceat(np.where(shared, 2 * np.abs(away) + (away > 0), 2 * len(ends_a)), first)
        hit = nearest < 2 * len(ends_a)
        found[left[hit]] = middle[left[hit]] + np.where(nearest[hit] % 2, 1, -1) * (nearest[hit] // 2)
        left = left[~hit & (width < high[left] - low[left])]
        reach = 4 * reach + 1
    return found


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The tokens of the first sequence that end with one of the second, in order.

    ``last`` holds the last token of each text; texts follow each other in
    both sequences. All intervals of one depth are split together.
    """
    cuts, low, high = [last], np.concatenate([[0], last[:-1] + 1]), last
    while (open_ := low < high).any():
        low, high = low[open_], high[open_]
        middle = nearest_shared(ends_a, ends_b, low, high)
        low, high, middle = (x[middle >= 0] for x in (low, high, middle))
        cuts.append(middle)
        low, high = np.concatenate([low, middle + 1]), np.concatenate([middle, high])
    return np.sort(np.concatenate(cuts))


class Aligner:
    """Two tokenizers, and the intervals that they were seen to cut alike."""

    def __init__(self, ranks: str, pieces: str, pattern: str = SPLIT_PATTERN):
        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self.a = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = {i: token for token, i in tokens.items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.length_a, self.length_b = np.zeros(max(self.bytes_a) + 1, np.int64), np.array([*map(len, self.bytes_b)])
        self.length_a[list(self.bytes_a)] = [*map(len, self.bytes_a.values())]
        # Each id as it is written within a group, at the end of its first half and at its end.
        self.width = max(len(self.length_a), len(names))
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(self.width)]
        self.splits = not any(" " in token.decode("utf-8", "replace").lstrip(" ") for token in self.bytes_b)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups, 1 if spelled wrongly
        self.starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.written: list[str] = []
        self.chars = 0

    def learn(self, intervals: list[str]) -> None:
        """Tokenizes and aligns intervals not met before."""
        tokens_a = [self.a.encode_ordinary(" " + x) for x in intervals]
        tokens_b = self.b.encode(intervals, num_threads=1)
        for i, text in enumerate(intervals):
            whole = b" " + text.encode()
            if (b"".join([self.bytes_a[t] for t in tokens_a[i]]) != whole
                    or b"".join([self.bytes_b[t] for t in tokens_b[i]]) != whole):
                tokens_a[i] = tokens_b[i] = []
        n_a, n_b = np.array([*map(len, tokens_a)]), np.array([*map(len, tokens_b)])
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        past_a, past_b = np.cumsum(n_a), np.cumsum(n_b)

        cuts_a = shared_cuts(ends_a, ends_b, past_a[n_a > 0] - 1) if len(ids_a) else np.zeros(0, np.int64)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        groups = np.diff(np.searchsorted(cuts_a, past_a), prepend=0)

        # Written order: the first tokenizer's tokens of a group, then the second's.
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        in_a, in_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[cuts_a], mark_b[cuts_b] = self.width, 2 * self.width
        order[np.arange(len(ids_a)) + np.repeat(cuts_b + 1 - in_b, in_a)] = ids_a + mark_a
        order[np.arange(len(ids_b)) + np.repeat(cuts_a + 1, in_b)] = ids_b + mark_b
        marked = [self.marked[i] for i in order.tolist()]
        stops = (past_a + past_b).tolist()
        self.written += ["".join(marked[start:stop]) for start, stop in zip([0, *stops], stops)]

        # Between two neighbouring ends of either sequence lies one pair of overlapping tokens.
        ends = np.union1d(ends_a, ends_b)
        pairs = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        n_links = n_a + n_b - groups

        first = len(self.known)
        self.known.update(zip(intervals, range(first, first + len(intervals))))
        self.chars += sum(map(len, intervals))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, groups, n_a == 0], 1)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def documents(self, texts: list[str | None]) -> Iterator[tuple]:
        """Token and group counts, the written groups and the distinct linked pairs with their numbers of links."""
        if len(self.known) > REMEMBERED or len(self.pairs) > REMEMBERED_LINKS or self.chars > REMEMBERED_CHARS:
            self.forget()
        parts = [(SINGLE_SPACE.split(x) if self.splits else [x]) if x else [] for x in texts]
        if new := [x for x in dict.fromkeys(x for own in parts for x in own) if x not in self.known]:
            self.learn(new)
        starts, pairs = self.starts, self.pairs
        nothing = np.zeros(0, np.int64)
        for own in parts:
            places = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            used, times = np.unique(places, return_counts=True)
            n_a, n_b, n_groups, wrong = (times @ self.sizes[used]).tolist()
            if wrong or not own:
                yield 0, 0, 0, 0, "", nothing, nothing
                continue
            lengths = starts[used + 1] - starts[used]
            at = np.arange(lengths.sum()) + np.repeat(starts[used] - np.cumsum(lengths) + lengths, lengths)
            distinct, where = np.unique(pairs[at], return_inverse=True)
            counts = np.bincount(where, np.repeat(times, lengths)).astype(np.int64)
            yield (n_a, n_b, n_groups, int(counts.sum()), "".join([self.written[i] for i in places.tolist()])[:-1],
                   distinct, counts)


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align_documents(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Both tokenizers' groups for each of ``docs`` (doc_id, text): ``SCHEMA``, one row per row.

    ``ranks`` is the rank file of a byte-level vocabulary, which gets each text
    after a space; ``pieces`` is a sentencepiece model, which adds that space
    itself. ``groups`` is written ``a1,a2|b1;a3|b2,b3`` with token ids;
    ``links`` holds each linked pair of ids once. Texts are worked on a
    megabyte at a time, so a batch of long texts takes no more memory.
    """
    def steps(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > STEP_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ranks, pieces
        aligner = _ALIGNERS[key] if key in _ALIGNERS else _ALIGNERS.setdefault(key, Aligner(*key))
        for batch in batches:
            for ids, texts in steps(batch):
                n_a, n_b, n_groups, n_links, groups, pairs, times = zip(*aligner.documents(texts))
                offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                pair = np.concatenate(pairs)
                structs = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, np.concatenate(times))],
                    ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *[pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)],
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), structs)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether no pair of the same ``a`` is in more.

    At most as many rows as pairs of the two vocabularies, however large the corpus.
    """
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    # One row per id of a vocabulary, so its size is bounded.
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    return pairs.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest"))
                                                        .alias("is_best"))


def link_strength(aligned: DataFrame, counts: DataFrame, key: str = "doc_id",
                  frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Per ``key`` of a document: ``n_best``, links to a partner of the highest count, and ``count_sum``, the counts of all links.

    ``aligned`` and ``counts`` are read several times, so store them first. A
    few pairs make up most links: the ``frequent`` most frequent go to all
    tasks, and only links of rarer pairs are shuffled for a join, in which no
    key is hot any more.
    """
    each = aligned.select(key, F.inline("links"))
    top = counts.orderBy(F.desc("count"), "a", "b").limit(frequent)
    known = each.join(F.broadcast(top), ["a", "b"])
    rare = each.join(F.broadcast(top.select("a", "b")), ["a", "b"], "left_anti").join(counts, ["a", "b"])
    return known.unionByName(rare).groupBy(key).agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
