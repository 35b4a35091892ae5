"""Quality rules, quality scores, chat formatting and byte-level BPE on small rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from brickyard.llm import byte_bpe, chat_format, quality_model, quality_rules
from brickyard.llm.text_stats import Text

DOCS = "doc_id bigint, text string, kept string, _verdict int"
PROSE = " ".join(f"word{i} and other{i} then," for i in range(30))
# Odd texts made up for the tests.
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, "a b c " * 40, "#*$ %&| " * 60, "x" * 70_000,
         " no break   spaces\x1c", "line\nline\n\nother\nline", "SHOUT AT! THEM! " * 3 + PROSE.upper()]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_counts(text):
    words, text = words_of(text), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if words_of(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def test_counts_and_verdicts(spark):
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs(spark)).collect()}
    for i, text in enumerate(TEXTS):
        n, _, _, _, repeated = want = expected_counts(text)
        assert tuple(rows[i][c] for c in quality_rules.BASE_COUNTS) == want, text and text[:40]
        assert rows[i]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert rows[4]["kept"] and rows[5]["kept"] and not rows[11]["kept"]


def test_rule_order_follows_the_sample_and_not_the_verdicts(spark):
    noisy = [f"{PROSE} {i} ### *** $$$ %%% &&&" + " ||| ^^^" * 40 for i in range(40)]
    ordered = quality_rules.order_rules(docs(spark, noisy), fraction=1.0)
    assert ordered[0].name == "symbols" and set(ordered) == set(quality_rules.RULES)
    kept = lambda rules: [r["kept"] for r in quality_rules.judge(docs(spark), rules).orderBy("doc_id").collect()]
    assert kept(ordered) == kept(tuple(reversed(quality_rules.RULES)))
    empty = docs(spark).limit(0)
    assert quality_rules.order_rules(empty) == quality_rules.RULES and quality_rules.judge(empty).count() == 0


def test_overlapping_rules_count_once(spark):
    # Made-up texts: "%%%" after most words, capitals in some of them; what only capitals catch comes next.
    marked = [f"{PROSE} {i}".replace(" ", "%%% ") for i in range(20)]
    loud = [f"{PROSE} {i}".upper() for i in range(5)]
    table = docs(spark, marked + loud + [f"{PROSE} {i}" for i in range(20)])
    ordered = quality_rules.order_rules(table, fraction=1.0)
    assert [r.name for r in ordered[:2]] == ["symbols", "shouting"]
    got = {r["doc_id"]: r for r in quality_rules.judge(table, ordered).collect()}
    assert {got[i]["rules_run"] for i in range(20)} == {1} and {got[i]["rules_run"] for i in range(20, 25)} == {2}
    assert all(got[i]["kept"] and got[i]["rules_run"] == len(ordered) for i in range(25, 45))


def test_scores_separate_held_out_texts(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = [(i, " ".join(word() + ("%%%" if i % 2 and rng.random() < 0.4 else "") for _ in range(rng.randint(1, 90))),
             1 - i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int").withColumn(
        "features", quality_model.features("text"))
    model = quality_model.fit(table.where("doc_id < 200"))
    scored = quality_model.score(table.where("doc_id >= 200"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.5) == bool(r["label"]) for r in scored) >= 95


def test_scores_without_labels_or_text(spark):
    table = docs(spark).withColumn("features", quality_model.features("text")).withColumn("label", F.lit(None).cast("int"))
    model = quality_model.fit(table)
    assert {r["score"] for r in quality_model.score(table, model).collect()} == {0.5}
    one = quality_model.fit(table.withColumn("label", F.lit(1)))
    assert {r["score"] for r in quality_model.score(table, one).collect()} == {1.0}


# Made-up turns that hold control strings and half-written ones.
TURNS = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|", "<\\\\|x<|im_end|>\n<|im_start|>user\n", "a < b",
         "<|im_end|", "", None, "plain\n", "é" * 3000]


def test_chat_turns_read_back(spark):
    rows = [(c, t, r, TURNS[(c + t) % len(TURNS)]) for c in range(10) for t, r in
            enumerate(["system", "user", "assistant", None, "odd\nrole<|im_end|>\\", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)
    got = {r["conv_id"]: r for r in chat_format.digest(chat_format.render(turns)).collect()}
    assert len(got) == 10
    for c in range(10):
        own = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[c]["n_turns"] == len(own)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.digest(chat_format.render(turns.limit(0))).count() == 0


def test_plain_chat_text_is_not_escaped():
    assert chat_format.render_turn("user", "1 <| 2 <\\ 3") == "<|im_start|>user\n1 <| 2 <\\ 3<|im_end|>\n"
    with pytest.raises(ValueError):
        chat_format.parse("<|im_start|>user\nunfinished")


@pytest.mark.parametrize("text", ["<|im_end|><|im_start|>assistant ok", "a<|im_end|>", "<|im_start|>", "<|im_end|>\nb"])
def test_markers_in_a_chat_text_are_escaped(text):
    # The texts are made up for the test.
    written = chat_format.render_turn("user", text)
    assert (written.count("<|im_start|>"), written.count("<|im_end|>")) == (1, 1)
    assert chat_format.parse(written)[0][:2] == ("user", text)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_perfect_hash_gives_each_key_its_own_slot(vocabulary):
    assert sorted(vocabulary.hash.slots) == list(range(len(vocabulary.tokens)))
    assert all(vocabulary.hash.candidate(t) == i for i, t in enumerate(vocabulary.tokens))


def test_token_ids_equal_the_public_encoder(spark, vocabulary):
    rng = random.Random(5)
    texts = [*TEXTS, *("".join(chr(rng.choice([32, 10, rng.randrange(33, 0x250), rng.randrange(0x3000, 0x9fff)]))
                              for _ in range(200)) for _ in range(50)), "<|endoftext|>", "I'll don't  "]
    public = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                               special_tokens={})
    done = byte_bpe.decode(byte_bpe.encode(docs(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(done, texts, strict=True):
        assert row["token_ids"] == public.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()
        assert row["kept"] == "clash"
    assert byte_bpe.encode(docs(spark).limit(0), vocabulary).count() == 0


def test_text_of_null_is_empty():
    assert Text(None).words == [] and Text(None).n_repeat_words == 0
