"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are cut into pre-tokens by the vocabulary's split pattern. A pre-token
that is itself a vocabulary entry is found with a minimal perfect hash: one
bucket read, one slot read and one comparison, in tables with as many slots as
entries. Any other pre-token is merged pair by pair, lowest rank first, with a
heap over a linked list of its bytes, so a pre-token of n bytes takes
O(n log n) steps however long it is.

Results of both tiers are remembered within a task, since words repeat. The
memory is emptied when it is full; that costs time, never a different result.

Defined cases: a null or empty text has no ids and decodes to no bytes; bytes
that are not valid UTF-8 are replaced as Python's ``replace`` handler does;
repeated rows are encoded alike; an empty table stays empty. All other columns
are kept, and a column that already has the output's name is replaced.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the published rank files are meant for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
REMEMBERED = 400_000
# Keys per bucket of the hash; small buckets find a free set of slots quickly.
BUCKET_KEYS = 3


class PerfectHash:
    """Maps each of n distinct byte strings to its own slot in 0..n-1.

    Keys are hashed to buckets; each bucket, largest first, gets the smallest
    seed that sends all of its keys to free slots. Buckets of one key come last
    and name a free slot directly (as a negative number), since few are left.
    Strings outside the set land on some slot too, so a lookup ends with one
    comparison.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // BUCKET_KEYS)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(i)
        self.seeds = [0] * self.buckets
        self.slots: list[int] = [-1] * self.size
        free = self.size
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            inside = [keys[i] for i in members[bucket]]
            seed = 1
            while len(inside) > 1:
                slots = [xxhash.xxh3_64_intdigest(key, seed) % self.size for key in inside]
                if len(set(slots)) == len(slots) and all(self.slots[s] < 0 for s in slots):
                    break
                seed += 1
            if len(inside) == 1:
                free = next(s for s in range(free - 1, -1, -1) if self.slots[s] < 0)
                slots, seed = [free], -1 - free
            for slot, i in zip(slots if inside else (), members[bucket]):
                self.slots[slot] = i
            self.seeds[bucket] = seed

    def candidate(self, key: bytes) -> int:
        """Index of the only key of the set that ``key`` can be equal to."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.buckets]
        return self.slots[-1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size]


class Vocabulary:
    """Tokens by rank with the lookup tables of both tiers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.ranks = ranks
        self.hash = PerfectHash(self.tokens)
        self.encoders: dict[str, Encoder] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Reads a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in (line.split() for line in lines if line.strip())})

    def encoder(self, pattern: str) -> Encoder:
        """The encoder for a split pattern, kept for later tasks of the same Python worker."""
        return self.encoders.setdefault(pattern, Encoder(self, pattern))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        i = self.hash.candidate(piece)
        return [self.ids[i]] if self.tokens[i] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merges the lowest-ranked adjacent pair, leftmost first, until none is in the vocabulary."""
        rank_of, n = self.ranks.get, len(piece)
        after = list(range(1, n + 1))      # start of the next part; n at the end, 0 once merged away
        before = list(range(-1, n))        # start of the previous part; -1 at the front
        # A heap entry is one number: rank, start of the left part, end of the right part.
        bits = n.bit_length()
        mask = (1 << bits) - 1
        heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1)
                if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            end, left = entry & mask, entry >> bits & mask
            middle = after[left]
            if not middle or middle == n or after[middle] != end:
                continue                   # one of the two parts has changed since
            after[left], after[middle], before[end] = end, 0, left
            if end < n and (rank := rank_of(piece[left:after[end]])) is not None:
                heappush(heap, (rank << bits | left) << bits | after[end])
            if left and (rank := rank_of(piece[before[left]:end])) is not None:
                heappush(heap, (rank << bits | before[left]) << bits | end)
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[piece[start:after[start]]])
            start = after[start]
        return ids


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pool[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return pool[shift + np.arange(len(shift))]


class Encoder(dict):
    """Pre-token to row number in a growing table of id lists."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        super().__init__()
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.pool, self.starts = array("i"), array("q")

    def __missing__(self, piece: str) -> int:
        row = self[piece] = len(self.starts)
        self.starts.append(len(self.pool))
        self.pool.extend(self.vocabulary.encode_piece(piece.encode("utf-8", "surrogatepass")))
        return row

    def encode(self, texts: list[str]) -> pa.Array:
        if len(self) > REMEMBERED:
            self.clear()
            self.pool, self.starts = array("i"), array("q")
        rows = [np.fromiter(map(self.__getitem__, self.split(t)), np.int64) for t in texts]
        starts = np.append(np.array(self.starts, np.int64), len(self.pool))
        lengths, pool = np.diff(starts), np.array(self.pool, np.int32)
        counts = [int(lengths[r].sum()) for r in rows]
        every = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        ids = gather(pool, starts[every], lengths[every])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids, pa.int32()))


def parts(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Slices of a binary column of about ``most_bytes`` each; one row at least."""
    if not len(column):
        return
    sizes = np.cumsum(np.nan_to_num(pc.binary_length(column).to_numpy(zero_copy_only=False)))
    cuts = np.flatnonzero(np.diff(sizes // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(column)]):
        yield column.slice(start, end - start)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the token ids of column ``text`` as ``out``, an array of int.

    The vocabulary's tables are sent to each executor once; their size is that
    of the rank file, not of the data.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value.encoder(pattern)
        for batch in batches:
            done = [encoder.encode([(t or b"").decode("utf-8", "replace") for t in part.to_pylist()])
                    for part in parts(batch)]
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(out, token_ids.asNondeterministic()(F.col(text).cast("binary")))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with the bytes of the tokens in ``ids`` as binary column ``out``; null ids give no bytes.

    An id outside the vocabulary is an error, not a gap in the text.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = dict(zip(shared.value.ids, shared.value.tokens))
        size = max(by_id, default=-1) + 1
        lengths = np.asarray([len(by_id.get(i, b"")) for i in range(size)], np.int64)
        known = np.asarray([i in by_id for i in range(size)], bool)
        starts = np.cumsum(lengths) - lengths
        pool = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(size)), np.uint8)
        for batch in batches:
            out_rows = []
            for row in range(len(batch)):
                tokens = batch[row].values
                tokens = np.zeros(0, np.int64) if tokens is None else tokens.to_numpy(zero_copy_only=False)
                if len(tokens) and not (tokens.min() >= 0 and tokens.max() < size and known[tokens].all()):
                    raise ValueError("a token id is not in the vocabulary")
                out_rows.append(gather(pool, starts[tokens], lengths[tokens]).tobytes())
            yield pa.array(out_rows, pa.binary())

    return df.withColumn(out, token_bytes.asNondeterministic()(F.col(ids)))
