"""Licence phrases and notices against a plain search of every block; the texts are made up for the test."""

from __future__ import annotations

import random
import re

from brickyard.llm import license_scan
from brickyard.llm.license_scan import CONTAINMENT, NOTICES, PHRASES

SCHEMA = "doc_id bigint, text string, words string, labels string"  # the last two clash with columns in use


def _brute(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    notices = [(label, set(license_scan._words_of(n)), len(license_scan._words_of(n))) for label, n in NOTICES]
    longest = max(n for *_, n in notices)
    found, best = {label for _, label in places}, 0.0
    for start in range(0, len(words), longest):
        block = set(words[start:start + 2 * longest])
        for label, own, _ in notices:
            if len(own & block) >= CONTAINMENT * len(own):
                found.add(label)
                best = max(best, len(own & block) / len(own))
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(found)), 1.0 if places else best)


def test_scan_equals_plain_search(spark):
    random.seed(11)
    filler = "the of and mit license under released terms public with software it is any free 4 0 nc by".split()
    texts = [None, "", " .,! ", "CC BY cc by CC-BY", "cc by", "cc  by4", "All rights reserved", "Éall rights reserved",
             "General Public Licence", "GENERAL\nPUBLIC. License", "cc by cc by cc by", "Released under the MIT License."]
    for _, notice in NOTICES:
        own = notice.split()
        texts += [notice, notice.upper(), " ".join(random.sample(own, len(own))), " ".join(own[1:]), " ".join(own[:-1])]
        around = random.choices(filler, k=random.randint(0, 90))
        texts.append(" ".join([*around, *own, *random.choices(filler, k=30)]))
    texts.append(" ".join(random.choices(filler, k=20_000)) + " Licensed under CC BY-SA 4.0. All rights reserved")
    rows = [(i, t, "kept out", "kept out") for i, t in enumerate(texts)]
    got = license_scan.scan(spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) + 1 and sum(r.doc_id == 4 for r in got) == 2
    wrong = [(texts[r.doc_id], tuple(r)[1:], _brute(texts[r.doc_id])) for r in got if tuple(r)[1:] != _brute(texts[r.doc_id])]
    assert not wrong, wrong[0]
    labels = {texts[r.doc_id]: r.labels for r in got}
    assert labels["Released under the MIT License."] == "mit"
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "All rights reserved")], "doc_id bigint, text string")
    plan = license_scan.scan(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
