"""Source mixing, URL verdicts, archive conversion and the pipeline on small rows."""

import gzip

import pytest
from pyspark.sql import functions as F

from brickyard.llm import arc_to_warc, queries, source_mix, url_trust


def test_weights_meet_all_targets(spark):
    rows = [(i, ["big", "mid", "small", None][min(3, i % 7)], ["en", "fr", None][i % 3], i % 4, 10 + i % 50, "clash")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic int, tokens bigint, weight string")
    mixed = source_mix.mix(df)
    assert mixed.count() == len(rows)
    for column in ("source", "lang", "topic"):
        found = mixed.groupBy(column).agg(F.sum("tokens").alias("n"), F.sum(F.col("tokens") * F.col("weight")).alias("w")).collect()
        flat = {r[column]: r["n"] ** source_mix.FLATTEN for r in found}
        scale = sum(r["n"] for r in found) / sum(flat.values())
        assert all(r["w"] == pytest.approx(scale * flat[r[column]], rel=0.01) for r in found)
    drawn, wanted = mixed.agg(F.sum("copies"), F.sum("weight")).first()
    assert drawn == pytest.approx(wanted, rel=0.05)
    copies = lambda made: [r["copies"] for r in made.orderBy("doc_id").collect()]
    assert copies(mixed) == copies(source_mix.mix(df.repartition(3)))


def test_mix_of_odd_texts(spark):
    kind = "doc_id bigint, text string, source string, lang string"
    df = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (3, "a b c", "a", "en"), (3, "a b c", "a", "en")], kind)
    labelled = source_mix.label(df, source_mix.fit_topics(df))
    assert [r["tokens"] for r in labelled.orderBy("doc_id").collect()] == [0, 0, 3, 3]
    assert source_mix.mix(labelled).count() == 4
    empty = df.limit(0)
    assert source_mix.mix(source_mix.label(empty, source_mix.fit_topics(empty))).count() == 0


def test_url_rules_and_links(spark):
    good, bad = "http://good.org/", "http://example.org/es/x"
    rows = [(1, "HTTP://WWW.Example.ORG/es/1?q#f", None), (2, "http://a.com/fr", ""), (3, "http://a.com/fr/x", None),
            (4, None, "x"), (5, "no scheme", None), (6, "x://b.net", None), (7, "https://example.org/en/12", None),
            (8, "http://myexample.org/es/", None), (9, good, '<a class="x" HREF="http://fine.net/1">'), (10, bad, None),
            (11, "http://farm.net/1", f"<a href='{bad}'>" + f"<a href={bad}>"), (12, "http://fine.net/", None)]
    got = {r["page_id"]: r for r in url_trust.judge(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"]) == ("www.example.org", "/es/1", "example.org/es/")
    want = {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow", 9: "allow",
            10: "block", 11: "block", 12: "allow"}
    assert {i: got[i]["verdict"] for i in got} == want
    assert [got[i]["rule"] for i in (2, 3, 4, 7, 8, 11)] == [None, "com/fr/", None, "example.org/en/1", "org/", None]
    assert (got[5]["host"], got[6]["host"], got[6]["path"]) == ("", "b.net", "")
    assert url_trust.judge(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_only_links_in_the_pages_count(spark, tmp_path):
    # Made-up pages: the rules block half of them, and four have no rule.
    urls = [f"http://example.org/es/{i}" if i % 2 else f"http://shop{i}.net/" for i in range(8)]
    pages = spark.createDataFrame([(i, url, '<a href="/next">') for i, url in enumerate(urls)],
                                  "page_id bigint, url string, html string")

    def judged(df, name):
        df.write.parquet(f"{tmp_path}/{name}/pages.parquet")
        return {r["page_id"]: r for r in queries.judge_urls(spark, f"{tmp_path}/{name}").collect()}

    own = judged(pages, "own")
    assert all((own[i]["verdict"], own[i]["distrust"]) == ("allow", None) for i in range(0, 8, 2))
    redirected = judged(pages.withColumn("html", F.replace("html", F.lit('"/'), F.lit('"http://example.org/'))), "redirected")
    assert all(redirected[i]["verdict"] == "block" and redirected[i]["distrust"] > 0 for i in range(8))


def test_scores_equal_personalised_pagerank_however_far_from_a_seed(spark, tmp_path):
    # Made-up hosts: a chain of 30 from the trusted seed, with a side arm and a ring.
    pairs = [(f"h{i}", f"h{i + 1}") for i in range(30)] + [("h3", "x"), ("x", "y"), ("y", "x"), ("h20", "h5")]
    links = spark.createDataFrame(pairs, "source string, target string")
    seeds = spark.createDataFrame([("trust", "h0", 3.0), ("trust", "h9", 1.0), ("distrust", "y", 2.0)],
                                  "kind string, host string, weight double")
    got = {(r["kind"], r["host"]): r["score"] for r in url_trust.propagate(links, seeds, str(tmp_path)).collect()}
    for kind, edges, start in (("trust", pairs, {"h0": 0.75, "h9": 0.25}), ("distrust", [(b, a) for a, b in pairs], {"y": 1.0})):
        score = {}
        for _ in range(500):
            passed = {h: 0.15 * w for h, w in start.items()}
            for a, b in edges:
                passed[b] = passed.get(b, 0) + 0.85 * score.get(a, 0) / sum(s == a for s, _ in edges)
            score = {h: v for h, v in passed.items() if v}
        assert {h for k, h in got if k == kind} == set(score)
        assert all(got[kind, h] == pytest.approx(v, rel=0.02) for h, v in score.items())
    assert ("trust", "h30") in got


def arc(version, records):
    """A made-up ARC file."""
    about = f"{version} 0 test\n{arc_to_warc.ARC_FIELDS[version]}\n".encode()
    out = b"filedesc://test 0.0.0.0 20200101000000 text/plain %d\n%b\n" % (len(about), about)
    for key, payload in records:
        content = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-Record-Key: %d\r\n\r\n%b" % (len(payload), key, payload)
        more = b"" if version == 1 else b"200 sum - 0 file "
        out += b"http://a b/%d 192.0.2.1 20200203040506 text/html %b%d\n%b\n" % (key, more, len(content), content)
    return out


def test_archives_keep_payloads_and_mark_revisits(spark, tmp_path):
    payloads = {1: b"", 2: b"same", 3: b"x\r\n\r\nWARC/1.0\r\n\r\n", 4: b"same", 5: "é\n".encode() * 5000, 6: b"", 7: b"same"}
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, [(k, payloads[k]) for k in (1, 2, 3)]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, [(k, payloads[k]) for k in (4, 5, 6, 7)])))
    (tmp_path / "arc/none.arc").write_bytes(arc(1, []))
    arc_to_warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r["key"]: r for r in arc_to_warc.references(arc_to_warc.warc_records(spark, str(tmp_path / "warc"))).collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 6, 2: 7, 3: None, 4: 7, 5: None, 6: None, 7: None}
    for k, payload in payloads.items():
        assert (got[k]["payload_bytes"], got[k]["payload_digest"]) == (len(payload), arc_to_warc.sha1(payload))
        assert got[k]["record_type"] == ("revisit" if got[k]["refers_to"] else "response")
    fields, block = next(f for p in (tmp_path / "warc").glob("*.gz") for f in arc_to_warc.read_warc(arc_to_warc.opened(p.read_bytes()))
                         if f[0]["WARC-Target-URI"] == "http://a b/3")
    assert fields["WARC-Date"] == "2020-02-03T04:05:06Z" and block.endswith(payloads[3])


def test_broken_archives_are_errors():
    whole = arc(1, [(1, b"text")])
    with pytest.raises(ValueError, match="cut short"):
        list(arc_to_warc.read_arc(arc_to_warc.opened(whole[:-3])))
    with pytest.raises(ValueError, match="version"):
        list(arc_to_warc.read_arc(arc_to_warc.opened(whole.replace(b"\n1 0", b"\n2 0"))))


def test_ordinary_archives_need_no_key(spark, tmp_path):
    # A made-up archive as crawlers wrote them: no added headers, equal pages, and a name lookup instead of a page.
    page = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n<p>same</p>"
    records = [(b"http://a/", b"20200101000000", b"text/html", page), (b"http://b/", b"20200301000000", b"text/html", page),
               (b"http://a/", b"20200101000000", b"text/html", page), (b"dns:a", b"20200101000000", b"text/dns", b"a 192.0.2.1\n")]
    whole = arc(1, []) + b"".join(b"%b 192.0.2.1 %b %b %d\n%b\n" % (u, d, t, len(c), c) for u, d, t, c in records)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/crawl.arc").write_bytes(whole)
    arc_to_warc.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = arc_to_warc.warc_records(spark, str(tmp_path / "warc"))
    assert sorted(r["record_type"] for r in found.collect()) == ["resource", "response", "revisit", "revisit"]
    assert sorted(r["payload_bytes"] for r in arc_to_warc.references(found).collect()) == [11, 11, 11, 12]


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    prose = lambda k: " ".join(f"w{k}x{i} and more{i * k}" for i in range(60))
    texts = [prose(k) for k in range(1, 12)] + [prose(3) + " end", "%%% ### " * 80, None, prose(40) + " " + prose(5)[:400]]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    steps = [docs]
    for _, stage in corpus_pipeline.STAGES:
        steps.append(stage(spark, steps[-1], "").checkpoint())
    ids = [{r["doc_id"] for r in s.select("doc_id").collect()} for s in steps]
    assert ids[1] == {*range(12), 14} and ids[2] == {*range(11), 14} and ids[3] == ids[2]
    assert all(s.columns == docs.columns for s in steps[:-1]) and "token_ids" in steps[-1].columns
    assert steps[3].where("doc_id = 14").first()["text"].startswith(prose(40))
    assert ids[4] <= ids[3] and ids[5] == ids[4]


def test_pipeline_keeps_columns_of_any_name_and_empty_tables(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    clashing = ["n_words", "kept", "topic", "weight", "copies", "tokens", "row", "number", "component_id", "removed", "class"]
    text = " ".join(f"word{i} and other{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "en", "s")], "doc_id bigint, text string, lang string, source string") \
        .withColumns({name: F.lit(f"own {name}") for name in clashing})
    full, empty = docs, docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        full, empty = stage(spark, full, "").checkpoint(), stage(spark, empty, "").checkpoint()
        assert full.columns == empty.columns == docs.columns and empty.count() == 0
        assert {r[name] for r in full.collect() for name in clashing} <= {f"own {name}" for name in clashing}
    assert corpus_pipeline.tokenize(spark, empty, "").count() == 0


def test_pipeline_keeps_one_row_of_each_group(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up texts: a repeated row, and an id that also names a copy of another document.
    one, two, three = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(4, one), (4, one), (7, one + " end"), (5, two), (5, one), (6, three), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(3, two), (4, one), (6, three)]


def test_pipeline_mix_reaches_the_target_shares(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up texts: one source and one language hold most of them.
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 97}" for k in range(20)), "rare" if i % 25 == 0 else "hot",
             "fr" if i % 16 == 0 else "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    mixed = corpus_pipeline.sample_to_target_weights(spark, docs, "").checkpoint()
    assert mixed.columns == docs.columns
    tokens = F.sum(F.size(F.split("text", " "))).alias("n")
    for column in ("source", "lang"):
        given, found = ({r[column]: r["n"] for r in df.groupBy(column).agg(tokens).collect()} for df in (docs, mixed))
        flat = {k: n ** source_mix.FLATTEN for k, n in given.items()}
        for k, n in found.items():
            assert n / sum(found.values()) == pytest.approx(flat[k] / sum(flat.values()), rel=0.1)
