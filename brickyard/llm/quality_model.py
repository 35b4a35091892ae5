"""Quality scores from a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of transformed statistics. For either label
the model holds a mean and a covariance, shrunk towards the pooled covariance
and its diagonal so that a class with few rows still has an invertible one.
The score is the probability of label 1 by Bayes' rule from both log
densities; their Mahalanobis distances use Cholesky factors computed once.

Fitting adds up products of the statistics in Spark over all labelled rows, so
only sums reach the driver, as many for any number of rows.

Defined cases: null and empty texts have the statistics of an empty text and
get a score; a document with both labels counts in both classes; labels of
unknown documents and null labels are ignored; without rows of both labels
every score is the share of label 1 (0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.text_stats import DIGITS, Text

FEATURES = ("words", "word_length", "symbols", "exclamations", "capitals", "digits",
            "repeated_words", "repeated_lines", "distinct_words", "commas_and_stops", "line_words")
SHRINK_TO_POOLED = 0.2
SHRINK_TO_DIAGONAL = 0.1


def statistics(t: Text) -> list[float]:
    """The values of FEATURES: logs of sizes, square roots of shares."""
    n = max(1, t.n_words)
    return [np.log1p(t.n_words), np.log1p(t.word_chars / n), np.sqrt(t.n_symbols / n),
            np.sqrt(t.raw.count(b"!") / n), np.sqrt(t.upper_share), np.sqrt(t.count(DIGITS) / n),
            np.sqrt(t.n_repeat_words / n), np.sqrt(t.n_dup_lines / max(1, len(t.lines))),
            np.log1p(t.word_ids[1]) - np.log1p(t.n_words), np.sqrt(t.count(b",.") / n),
            np.log1p(n / max(1, len(t.lines)))]


def features(text: str) -> Column:
    """The statistics of a text column as an array of double, never null."""
    @F.arrow_udf("array<double>")
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([statistics(Text(raw.as_py())) for raw in batch], pa.list_(pa.float64()))

    return computed.asNondeterministic()(F.col(text).cast("binary"))


@dataclass
class Discriminant:
    """Means and covariances of the classes 0 and 1, and their numbers of rows."""

    counts: tuple[float, float]
    means: np.ndarray
    covariances: np.ndarray

    @cached_property
    def factors(self) -> list[tuple[np.ndarray, float]]:
        """Per class the inverse of the covariance's Cholesky factor and the log of its determinant."""
        lower = [np.linalg.cholesky(c) for c in self.covariances]
        return [(np.linalg.inv(f), 2 * float(np.log(np.diag(f)).sum())) for f in lower]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = sum(self.counts)
        if min(self.counts) < 2:
            return np.full(len(x), self.counts[1] / total if total else 0.5)
        log_density = [np.log(self.counts[k] / total) - 0.5 * (log_det + (((x - self.means[k]) @ inverse.T) ** 2).sum(1))
                       for k, (inverse, log_det) in enumerate(self.factors)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(df: DataFrame, vector: str = "features", label: str = "label", size: int = len(FEATURES)) -> Discriminant:
    """Fits the discriminant to all rows with label 0 or 1."""
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.col(vector)[i] for i in range(size)]
    sums = {r["label"]: r for r in df.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in upper)).alias("products")).collect()}
    counts, means, scatter = [0.0, 0.0], np.zeros((2, size)), np.zeros((2, size, size))
    for k, r in sums.items():
        counts[k] = float(r["n"])
        means[k] = np.asarray(r["sums"]) / r["n"]
        for (i, j), value in zip(upper, r["products"]):
            scatter[k, i, j] = scatter[k, j, i] = value
        scatter[k] -= r["n"] * np.outer(means[k], means[k])
    pooled = scatter.sum(0) / max(1.0, sum(counts) - 2)
    shrunk = []
    for k in range(2):
        own = scatter[k] / max(1.0, counts[k] - 1)
        mixed = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        mixed = (1 - SHRINK_TO_DIAGONAL) * mixed + SHRINK_TO_DIAGONAL * np.diag(np.diag(mixed))
        shrunk.append(mixed + 1e-4 * np.eye(size))
    return Discriminant((counts[0], counts[1]), means, np.asarray(shrunk))


def score(df: DataFrame, model: Discriminant, vector: str = "features", out: str = "score") -> DataFrame:
    """``df`` with the probability of label 1 as ``out``."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.asarray(batch.flatten()).reshape(len(batch), -1)
            yield pa.array(model.score(x) if len(x) else [], pa.float64())

    return df.withColumn(out, scores(F.col(vector)))
