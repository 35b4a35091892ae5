"""Removal of repeated passages against a set of all windows, and suffix order against plain sorting."""

import random

import numpy as np
import pytest

from brickyard.llm import suffix_dedup


def expected(rows, window):
    """Removed positions per (id, text), from every window's earliest place."""
    rows = sorted({(i, (t or "").encode()) for i, t in rows})
    earliest = {}
    for i, t in rows:
        for p in range(len(t) - window + 1):
            earliest[t[p:p + window]] = min(earliest.get(t[p:p + window], (i, p)), (i, p))
    return {(i, t): {q for p in range(len(t) - window + 1) if earliest[t[p:p + window]] < (i, p)
                     for q in range(p, p + window)} for i, t in rows}


@pytest.mark.parametrize("seed", range(4))
def test_suffix_order(seed):
    rng = np.random.default_rng(seed)
    data = np.concatenate([rng.integers(0, 4 + 60 * seed, 3000), [5] * 300, np.tile([7, 8], 200)]).astype(np.uint8)
    data = np.concatenate([data, data[500:1500], data[:1]])
    raw = data.tobytes() + bytes(100)
    order = suffix_dedup.suffix_array(data, 100, suffix_dedup.block_ranks(data, 100))
    assert sorted(order.tolist()) == list(range(len(data)))
    found = [raw[i:i + 100] for i in order if i + 100 <= len(data)]
    assert found == sorted(found)


@pytest.mark.parametrize("window, most_sorted", [(100, 1000), (40, 1000), (100, 0), (40, 3)])
def test_removed_bytes_equal_all_windows(spark, window, most_sorted):
    rng = random.Random(window)
    word = lambda: rng.choice(["the", "of", "é", "ü", "\n"]) + rng.choice("abcdefgh") * rng.randint(1, 4)
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(10, 80)) for _ in range(6)]
    # Made-up texts: shared passages in different surroundings, copies, runs of one byte.
    texts = [prose(rng.randint(0, 40)) + rng.choice(passages) + prose(rng.randint(0, 40)) + rng.choice(passages)
             for _ in range(60)]
    texts += [texts[3], texts[3], texts[7] + "x", None, "", "short", "a" * 500, "b" + "a" * 300, "ab" * 200, "é" * 80,
              passages[0] * 3]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    rows += [rows[5], rows[20]]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, kept string")
    got = suffix_dedup.dedup(df.repartition(5), window=window, most_sorted=most_sorted).collect()
    want = expected(rows, window)
    by_id = {i: (t or "").encode() for i, t in rows}
    assert len(got) == len(rows) and sum(map(len, want.values())) > 1000
    for r in got:
        text = by_id[r["doc_id"]]
        gone = want[r["doc_id"], text]
        assert {q for s in r["removed"] for q in range(s["start"], s["end"])} == gone
        assert bytes(r["kept"]) == bytes(b for q, b in enumerate(text) if q not in gone)
        assert r["n_bytes"] == len(text)
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def test_nothing_to_remove(spark):
    kind = "doc_id bigint, text string"
    assert suffix_dedup.dedup(spark.createDataFrame([], kind)).count() == 0
    row = suffix_dedup.dedup(spark.createDataFrame([(None, "x" * 50)], kind)).first()
    assert row["doc_id"] is None and row["removed"] == [] and row["n_bytes"] == 50
