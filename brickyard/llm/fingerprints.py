"""64-bit fingerprints of words, word windows and byte spans for many texts at once.

Texts are laid end to end in one buffer. A polynomial hash with prefix sums
then gives the fingerprint of any span from two reads, so all words and all
windows are hashed with array operations instead of a loop. Arithmetic wraps
at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all others; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = [np.full(1 << bits, b, np.uint64) for b in (BASE, BASE_INVERSE)]
    for b in bases:
        b[0] = 1
    return np.cumprod(bases[0]), np.cumprod(bases[1])


class Spans:
    """Fingerprints of spans of a byte buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        powers, self.inverse = _powers(max(21, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def fingerprint(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + lengths)


def chunks(texts: list[bytes | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``most`` bytes (one text at least) with the number of the first."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        if held and size + len(text or b"") > most:
            yield first, held
            first, size, held = i, 0, []
        held.append(text or b"")
        size += len(text or b"") + 1
    if held:
        yield first, held


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of each text's windows of ``words`` words, and where each text's begin.

    A-Z count as a-z. A text with fewer words has one fingerprint, that of all
    its words; a text without words has none.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = ~IS_SPACE[data]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    word = Spans(data, FOLDED_VALUES).fingerprint(starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    window = word[:max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        window = mix(window) + word[k:k + len(window)]
    window = mix(window)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            sets.append(np.unique(window[a:b - words + 1]))
        elif b > a:
            whole = word[a:a + 1]
            for k in range(a + 1, b):
                whole = mix(whole) + word[k]
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def signed(x: np.ndarray) -> pa.Array:
    """Unsigned numbers as the bigint of the same bits."""
    return pa.array(x.view(np.int64))
