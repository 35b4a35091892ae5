"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that applies to it; later rules are
then not computed. What the rules cost and which documents they reject is
measured on a sample. The rule with the most rejections per second of work comes
first, then the best one for what that rule leaves over, and so on: rules that
catch the same documents don't all count as useful. The order changes how long
the job takes, never which documents stay; ``rules_run`` tells how many rules
each document took.

The base test (too few words, or more than half of the words in repeated
passages) comes first for every document, since its counts are part of the
output.

Defined cases: a null or empty text has no words and fails the base test;
repeated rows get the same verdict; an empty table stays empty, with the rules
in their given order. All other columns are kept; columns named like an output
are replaced.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.text_stats import Text


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


LETTER_WORD = re.compile(rb"[^\s]*[A-Za-z\x80-\xff][^\s]*")

RULES = (
    # Mark-up remnants, separators and decoration instead of sentences.
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    # Mostly capitals: banners and spam.
    Rule("shouting", lambda t: t.upper_share > 0.4),
    Rule("exclamations", lambda t: 10 * t.raw.count(b"!") > 3 * t.n_words),
    # Menus and templates: most lines say what an earlier line said.
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    # Runs of characters without spaces, or single letters.
    Rule("word_length", lambda t: not 2 <= t.word_chars / max(1, t.n_words) <= 25),
    # A few words over and over, in changing order.
    Rule("vocabulary", lambda t: 50 * t.word_ids[1] < t.n_words),
    # Tables, code and separators: many words without a letter.
    Rule("letters", lambda t: 10 * len(LETTER_WORD.findall(t.raw)) < 7 * t.n_words),
    # Text that says next to nothing new, whatever its words; prose keeps a third of its size or more.
    Rule("redundancy", lambda t: 5 * len(zlib.compress(t.raw, 1)) < len(t.raw)),
)
MIN_WORDS = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT = ", ".join([*(f"{c}: bigint" for c in BASE_COUNTS), "base_failed: boolean", "kept: boolean",
                    "rejected_by: string", "rules_run: bigint"])


def base_failed(text: Text) -> bool:
    return text.n_words < MIN_WORDS or 100 * text.n_repeat_words > 50 * text.n_words


def order_rules(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                fraction: float = 0.01, seed: int = 17) -> tuple[Rule, ...]:
    """The rules in the order that rejects most documents per second of work, measured on ``fraction`` of the rows.

    Rules are timed on documents that pass the base test, as those are all
    they will see. Each task counts which sets of rules reject its documents,
    so the driver gets a row per set and task. Rules that would reject nothing
    any more come last, the cheapest first; without a sample they keep their order.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, caught = [0.0] * len(rules), Counter()
        for batch in batches:
            for raw in batch.column(0):
                text = Text(raw.as_py())
                if base_failed(text):
                    continue
                by = 0
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    by |= bool(rule.rejects(text)) << i
                    seconds[i] += time.perf_counter() - began
                caught[by] += 1
        if caught:
            yield pa.RecordBatch.from_pydict({"caught": list(caught), "docs": list(caught.values()),
                                              "seconds": [seconds] + [[0.0] * len(rules)] * (len(caught) - 1)})

    sample = df.select(F.col(text).cast("binary")).sample(fraction=fraction, seed=seed)
    measured = sample.mapInArrow(measure, "caught bigint, docs bigint, seconds array<double>").collect()
    cost = [sum(r["seconds"][i] for r in measured) for i in range(len(rules))]
    order: list[int] = []
    while len(order) < len(rules):
        done = sum(1 << i for i in order)
        left = [r for r in measured if not r["caught"] & done]
        gain = {i: sum(r["docs"] for r in left if r["caught"] >> i & 1) for i in range(len(rules)) if i not in order}
        order.append(max(gain, key=lambda i: (gain[i] / max(cost[i], 1e-9), -cost[i])))
    return tuple(rules[i] for i in order)


def judge(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``df`` with the base counts, ``base_failed``, ``kept``, ``rejected_by`` (null where kept) and ``rules_run``."""
    @F.arrow_udf(f"struct<{OUTPUT}>")
    def verdict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for raw in batch:
                t = Text(raw.as_py())
                failed = base_failed(t)
                at = None if failed else next((i for i, r in enumerate(rules, 1) if r.rejects(t)), None)
                by = "base" if failed else rules[at - 1].name if at else None
                rows.append({c: getattr(t, c) for c in BASE_COUNTS}
                            | {"base_failed": failed, "kept": by is None, "rejected_by": by,
                               "rules_run": 0 if failed else at or len(rules)})
            yield pa.array(rows, pa.struct([*((c, pa.int64()) for c in BASE_COUNTS), ("base_failed", pa.bool_()),
                                            ("kept", pa.bool_()), ("rejected_by", pa.string()), ("rules_run", pa.int64())]))

    outputs = [part.split(":")[0] for part in OUTPUT.split(", ")]
    judged = df.withColumn("_verdict", verdict.asNondeterministic()(F.col(text).cast("binary")))
    return judged.withColumns({c: F.col("_verdict")[c] for c in outputs}).drop("_verdict")
