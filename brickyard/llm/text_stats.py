"""Counts over one text, each computed when first asked for."""

from __future__ import annotations

from functools import cached_property

import numpy as np

SPACES = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"


class Text:
    """A text as UTF-8 bytes. Words are runs of bytes other than ASCII white space; null is an empty text."""

    def __init__(self, raw: bytes | None):
        self.raw = raw or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def text(self) -> str:
        return self.raw.decode("utf-8", "replace")

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(self.raw.count(c) for c in SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    def count(self, characters: bytes) -> int:
        return sum(self.raw.count(c) for c in characters)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that are equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_ids(self) -> tuple[np.ndarray, int]:
        """Words numbered by first use, and how many are distinct."""
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        return ids, len(numbers)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that occur twice or more, the first one included."""
        ids, distinct = self.word_ids
        if len(ids) < 4:
            return 0
        pairs = ids[:-2] * distinct + ids[1:-1]
        if distinct > 1 << 20:  # keeps the product below 2**63
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs * distinct + ids[2:], return_inverse=True, return_counts=True)
        repeated = times[window] > 1
        inside = np.zeros(len(ids), bool)
        for shift in range(3):
            inside[shift:len(ids) - 2 + shift] |= repeated
        return int(inside.sum())

    @cached_property
    def upper_share(self) -> float:
        """Upper-case letters among all ASCII letters."""
        upper = sum(map(self.raw.count, (bytes([c]) for c in range(65, 91))))
        lower = sum(map(self.raw.count, (bytes([c]) for c in range(97, 123))))
        return upper / max(1, upper + lower)
