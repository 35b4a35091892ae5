"""Fill-in-the-middle transformation of documents for training infilling models.

A text is cut at two places into prefix, middle and suffix, which are put in
another order behind markers, so that a model learns to write the middle from
both sides. Cuts fall between units: a word with the white space before it, or
white space at the end of the text.

Where the units end is read off a wavelet matrix over the classes of the text's
characters (white space or not, and whether the character before it was white
space). A unit ends before every white space that follows a word, so the number
of units up to a place is a rank, and the k-th unit's end is found by bisection on
ranks. The matrix takes a few bytes per hundred characters beside the classes.

Which form a document gets and where it is cut depends on its id and a seed only,
so every run gives the same output.

Defined cases: a null text counts as empty; an empty text and one that holds a
marker stay plain, since their pieces could not be told apart again. Repeated
rows give the same output; a null id is hashed as empty text. Other columns are
kept; one that has the name of an output is replaced. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
BLOCK = 512  # characters between two stored ranks

SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class WaveletMatrix:
    """Rank queries over a sequence of classes of ``bits`` bits each."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.size, self.levels = len(classes), []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            counts = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK), dtype=np.int64)
            self.levels.append((np.packbits(ones), np.concatenate([[0], np.cumsum(counts)]), len(ones) - counts.sum()))
            classes = np.concatenate([classes[~ones], classes[ones]])  # stable: zeros first, then ones

    def _ones(self, level: int, stop: int) -> int:
        """Ones among the first ``stop`` bits of a level."""
        bits, before, _ = self.levels[level]
        start = stop // BLOCK * BLOCK
        inside = np.unpackbits(bits[start // 8:(stop + 7) // 8], count=stop - start)
        return int(before[stop // BLOCK]) + int(inside.sum())

    def rank(self, kind: int, stop: int) -> int:
        """How often class ``kind`` occurs among the first ``stop`` characters."""
        start = 0
        for level, (_, _, zeros) in enumerate(self.levels):
            before, upto = self._ones(level, start), self._ones(level, stop)
            if kind >> len(self.levels) - 1 - level & 1:
                start, stop = int(zeros) + before, int(zeros) + upto
            else:
                start, stop = start - before, stop - upto
        return stop - start


class Units:
    """The units of a text, found by ranks of character classes."""

    SPACE_AFTER_WORD = 2  # white space 1 or 3 follows white space, 0 and 1 are other characters

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        space = (codes == 32) | (codes >= 9) & (codes <= 13)
        after_space = np.concatenate([[True], space[:-1]])
        self.size = len(codes)
        self.classes = WaveletMatrix(2 * space.astype(np.uint8) + after_space, 2)
        self.count = self.upto(self.size)

    def upto(self, stop: int) -> int:
        """Units that end at or before the first ``stop`` characters."""
        inside = min(stop + 1, self.size)
        return self.classes.rank(self.SPACE_AFTER_WORD, inside) + (stop == self.size)

    def end(self, k: int) -> int:
        """Characters in the first ``k`` units: the smallest place with ``k`` unit ends up to it."""
        low, high = 0, self.size
        while low < high and k:
            middle = (low + high) // 2
            low, high = (low, middle) if self.upto(middle) >= k else (middle + 1, high)
        return low if k else 0


def transform(text: str, key: str, fim_percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the output for one text; ``key`` draws all choices."""
    units = Units(text) if text else None
    n = units.count if units else 0
    draws = sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in MARKERS) or h3 % 100 >= fim_percent:
        return n, "plain", None, None, text
    first, second = map(units.end, sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < spm_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, first, second - first, output


def fill_in_middle(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text) with the columns of ``SCHEMA``.

    ``fim_percent`` of the documents are transformed, of these ``spm_percent``
    with the suffix first. ``prefix_chars`` and ``middle_chars`` are null for plain ones.
    """
    @F.pandas_udf(SCHEMA)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = [transform(text or "", key, fim_percent, spm_percent) for key, text in zip(keys, texts)]
            yield pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "output"]).astype(
                {"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    names = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    return (docs.withColumn("_fim", run(key, F.col("text")))
            .select(*[c for c in docs.columns if c not in names], *[F.col(f"_fim.{c}").alias(c) for c in names]))


def restore(output: str = "output", form: str = "form") -> F.Column:
    """The text before the transformation, rebuilt from the output and its form."""
    text = F.col(output)

    def between(start: str, stop: str | None) -> F.Column:
        rest = F.substring(text, F.locate(start, text) + len(start), F.length(text))
        return F.substring(rest, F.lit(1), F.locate(stop, rest) - 1) if stop else rest

    # The first occurrence of each marker is the one put in, as the pieces hold none.
    return (F.when(F.col(form) == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(F.col(form) == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(text))
