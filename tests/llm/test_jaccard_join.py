"""The similarity join against comparing every pair, and components against a search."""

import random
import re

import pytest

from brickyard.llm import jaccard_join
from brickyard.llm.components import components


def sets_of(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


def smallest_reachable(nodes, linked):
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def corpus(rng):
    """Made-up texts: families of edited copies, texts that share a passage, short and odd ones."""
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3) + rng.choice("xyz")
    texts = [None, "", "  ", "one", "ONE", "one two", "one two", "One Two three", "É é", "é é"]
    passage = [word() for _ in range(60)]
    for size in (8, 14, 25, 60, 200, 700):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(7):
                own = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    own[rng.randrange(size)] = word()
                texts.append(" ".join(own))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(3, 30))]) for _ in range(25)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent", "pair_cost", "block"),
                         [(3, 90, 1.0, 20_000), (5, 80, 1e9, 20_000), (3, 90, 1e9, 3)])
def test_join_equals_all_pairs(spark, words, percent, pair_cost, block):
    texts = corpus(random.Random(words + block))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, component_id int")
    got = {r["doc_id"]: r for r in jaccard_join.join(df, words=words, percent=percent, pair_cost=pair_cost,
                                                     block=block).collect()}
    sets = [sets_of(t, words) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(sets)), linked)
    assert len(got) == len(texts) and len(set(want.values())) < len(texts) - 40
    for i in range(len(texts)):
        assert (got[i]["n_shingles"], got[i]["component_id"]) == (len(sets[i]), want[i]), texts[i]


def test_large_groups_are_compared_in_bounded_steps(spark, monkeypatch):
    # Made-up texts: pairs of near copies that all share a long passage, but are not similar to other pairs.
    rng, block, connect, with_partner = random.Random(4), 20, jaccard_join.connect, jaccard_join.with_partner
    passage = " ".join(f"p{i}" for i in range(70))
    texts = []
    for _ in range(100):
        own = " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))
        texts += [f"{passage} {own}", f"{passage} {own} end"]

    def connect_few(sets, queries, percent):
        assert len(sets) <= 3 * block
        return connect(sets, queries, percent)

    def few_with_partner(sketches, sizes, percent):
        assert len(sketches) <= 3 * block
        return with_partner(sketches, sizes, percent)

    monkeypatch.setattr(jaccard_join, "connect", connect_few)
    monkeypatch.setattr(jaccard_join, "with_partner", few_with_partner)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = jaccard_join.join(df, words=3, percent=80, block=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_costly_pairs_use_deletions():
    assert jaccard_join.allocate(5, 100, 130, 90, 10_000, 1e9).deleting > 0
    assert jaccard_join.allocate(5, 100, 130, 90, 10, 1.0).deleting == 0


def test_join_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_join.join(df).count() == 0
    assert jaccard_join.join(spark.createDataFrame([(5, None)], "doc_id bigint, text string")).collect() == [(5, 0, 5)]


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)] + [(7, 7), (5, 4), (4, 5)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert len(got) == len(want) and len(set(got.values())) == 2
    assert all((got[a] == got[b]) == (want[a] == want[b]) for a in got for b in (0, 1000))
    assert components(spark.createDataFrame([(3, 3)], "a bigint, b bigint")).count() == 0
