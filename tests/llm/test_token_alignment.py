"""Token alignment against a brute-force version on whole texts; the texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brickyard.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = (os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
SCHEMA = "doc_id bigint, text string, groups string"  # the last column clashes with an output

random.seed(5)
TEXTS = [
    "plain words, and more words", "plain words, and more words", "  two  spaces \n and\ttabs  ", "x", " ", "\n",
    "ünïcödé 漢字かな交じり文 😀😀 é", "<|endoftext|> <s> </s> <unk> <0x0A>", "a▁b spells a space otherwise",
    "no" * 3000, " " * 500 + "end", "line one.\nline two,line three\r\nfour",
    " ".join("".join(random.choice("abcdeé1.,ß漢") for _ in range(random.randint(1, 9))) for _ in range(3000)),
]


@pytest.fixture(scope="module")
def expected():
    """Groups and links of each text from the byte ends of its tokens, found in one pass over all ends."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    known = token_alignment.Aligner(*FILES)
    out = []
    for text in TEXTS:
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = [known.bytes_a[i] for i in ids[0]], [known.bytes_b[i] for i in ids[1]]
        if any(b"".join(t) != b" " + text.encode() for t in tokens):
            out.append((0, 0, 0, "", Counter()))
            continue
        owners = [[i for i, t in zip(own, side) for _ in t] for own, side in zip(ids, tokens)]
        starts = [[k for k, t in enumerate(side) for _ in t] for side in tokens]
        ends = [{sum(map(len, side[:k + 1])): k + 1 for k in range(len(side))} if len(side) < 400 else None for side in tokens]
        for n, side in enumerate(tokens):
            if ends[n] is None:
                done, ends[n] = 0, {}
                for k, t in enumerate(side):
                    done += len(t)
                    ends[n][done] = k + 1
        groups, before = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, ids[n][before[n]:now[n]])) for n in (0, 1)))
            before = now
        pairs = {(i, j): (x, y) for i, j, x, y in zip(*starts, *owners)}
        out.append((len(ids[0]), len(ids[1]), len(groups), ";".join(groups), Counter(pairs.values())))
    return out


def test_groups_links_and_strength_equal_brute_force(spark, expected, monkeypatch):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate([*TEXTS, None, ""])], SCHEMA)
    aligned = token_alignment.align_documents(docs.repartition(3), *FILES).checkpoint()
    rows = {r.doc_id: r for r in aligned.collect()}
    counts = Counter(pair for *_, links in expected for pair in links)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for frequent in (5, 100_000):  # nearly all links by join, or all by lookup
        strength = {r.doc_id: r for r in token_alignment.link_strength(
            aligned, token_alignment.pair_counts(aligned), frequent=frequent).collect()}
        for i, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
            r = rows[i]
            assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, n_groups, groups), TEXTS[i][:40]
            assert {(x.a, x.b): x.times for x in r.links} == links and r.n_links == links.total()
            if links:
                assert strength[i].count_sum == sum(n * counts[pair] for pair, n in links.items())
                assert strength[i].n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
    for i in (len(TEXTS), len(TEXTS) + 1, 8):  # null, empty, and a text that the pieces spell otherwise
        assert (rows[i].n_a, rows[i].n_links, rows[i].groups, rows[i].links) == (0, 0, "", [])


def test_memory_of_intervals_changes_nothing(monkeypatch):
    aligner = token_alignment.Aligner(*FILES)
    at_once = [[x.tolist() if hasattr(x, "tolist") else x for x in row] for row in aligner.documents(TEXTS)]
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    singly = [[x.tolist() if hasattr(x, "tolist") else x for x in next(aligner.documents([text]))] for text in TEXTS]
    assert at_once == singly
    aligner.splits = False  # whole texts as one interval
    aligner.forget()
    assert [r[:5] for r in aligner.documents(TEXTS)] == [tuple(r[:5]) for r in at_once]


def test_no_documents(spark):
    aligned = token_alignment.align_documents(spark.createDataFrame([], SCHEMA), *FILES).checkpoint()
    assert aligned.count() == 0
    assert token_alignment.link_strength(aligned, token_alignment.pair_counts(aligned)).count() == 0
