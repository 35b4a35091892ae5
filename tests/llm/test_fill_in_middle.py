"""Fill-in-the-middle output against the unit pattern and a round trip; the texts are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from brickyard.llm import fill_in_middle
from brickyard.llm.fill_in_middle import Units

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, form string, extra int"  # form clashes with an output

random.seed(3)
TEXTS = ["", " ", "a", " a", "a ", "a<", "a <P", "<S", "a b \x1f c", "has <M> inside", "é 😀 漢 字", "a " * 3000,
         *["".join(random.choice(" \n\tab<é😀") for _ in range(random.choice([2, 3, 8, 30, 600, 1500]))) for _ in range(400)]]


def test_units_equal_the_pattern():
    for text in filter(None, TEXTS):
        ends = [0, *[m.end() for m in UNIT.finditer(text)]]
        units = Units(text)
        assert units.count == len(ends) - 1
        for k in random.sample(range(len(ends)), min(5, len(ends))):
            assert units.end(k) == ends[k], (text, k)


def _expected(doc: int, text: str) -> tuple:
    draws = sha256(f"42:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[i:i + 8], 16) for i in (0, 8, 16, 24))
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    i, j = sorted(h % (len(units) + 1) for h in (h1, h2))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    form = "spm" if h4 % 100 < 80 else "psm"
    return len(units), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def test_output_and_round_trip(spark):
    docs = spark.createDataFrame([*[(i, t, "old", i) for i, t in enumerate(TEXTS)], (900, None, "old", 1),
                                  (1, TEXTS[1], "old", 1), (None, "no id", "old", 2)], SCHEMA)
    done = fill_in_middle.fill_in_middle(docs.repartition(3)).withColumn("restored", fill_in_middle.restore())
    assert done.columns == ["doc_id", "text", "extra", "n_units", "form", "prefix_chars", "middle_chars", "output", "restored"]
    rows = done.collect()
    assert len(rows) == len(TEXTS) + 3 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
