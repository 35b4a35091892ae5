"""Allow or block pages by URL rules and, where none fits, by the link graph around their host.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest rule that fits decides. Hosts with allowed pages
are trusted seeds, hosts with blocked pages are distrusted ones. Trust flows
along links (who is linked by good hosts is good), distrust against them (who
links to bad hosts is bad), both as personalised PageRank over host edges. A
page without a rule is blocked when its host has clearly more distrust than
trust.

Everything is joined at host grain, so a host with very many pages adds one
row to the graph. Joins of pages with their hosts' results are ordinary ones,
which Spark splits when a host is large.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
fits no rule and is allowed; null html has no links; repeated rows are judged
alike; an empty table stays empty; columns other than id, url and html are not
read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.session import run_dir

# Action, host, start of the path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""
DAMPING = 0.85
# Scores are final once five more rounds raise none by more than this share.
CLOSE = 0.01
# How many times a host's trust its distrust must be for its pages to be blocked.
MARGIN = 2.0


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(hosts: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``host`` with all rules for it or a domain above it, longest first."""
    table = hosts.sparkSession.createDataFrame(list(rules), "verdict string, domain string, start string")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(F.length(F.concat("domain", "start")).alias("length"), F.concat("domain", "start").alias("rule"),
                    "start", "verdict")
    return (hosts.where("host <> ''").withColumn("domain", F.explode(above)).join(table, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts from the absolute links in ``html``."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1))
    return (pages.select(F.col("host").alias("source"), target.alias("url"))
            .select("source", host_of(F.col("url")).alias("target"))
            .where("source <> '' and target <> '' and source <> target").distinct())


def propagate(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """``host``, ``kind`` and ``score``: trust along links and distrust against them, from weighted ``seeds``."""
    spark = links.sparkSession
    both = links.select(F.lit("trust").alias("kind"), "source", "target").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target")))
    degree = both.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    both.join(degree, ["kind", "source"]).write.mode("overwrite").parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score"))
    start.withColumn("score", (1 - DAMPING) * F.col("score")).write.mode("overwrite").parquet(f"{folder}/scores0")
    start = scores = spark.read.parquet(f"{folder}/scores0")
    # From here scores only rise, by less each round, so a host however far from a seed is reached before the end.
    finished, step = False, 0
    while not finished:
        before, step = scores, step + 1
        for _ in range(5):
            passed = scores.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score"))
            scores = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores.write.mode("overwrite").parquet(f"{folder}/scores{step}")  # keeps plans short and finished rounds safe
        scores = spark.read.parquet(f"{folder}/scores{step}")
        known = before.withColumnRenamed("score", "before")
        risen = scores.join(known, ["kind", "host"], "left").where(
            F.col("score") * (1 - CLOSE) > F.coalesce("before", F.lit(0.0)))
        finished = risen.isEmpty()
    return scores


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict`` for each row of ``pages``."""
    folder = run_dir(pages.sparkSession, "url-trust")
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    by_host = fitting_rules(located.select("host").distinct(), rules)
    fits = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["start"])), F.lit(0))
    located.drop("html").join(by_host, "host", "left").select(
        "page_id", "host", "path", fits["rule"].alias("rule"), fits["verdict"].alias("by_rule")) \
        .write.mode("overwrite").parquet(f"{folder}/ruled")
    ruled = pages.sparkSession.read.parquet(f"{folder}/ruled")
    seeds = ruled.where("by_rule is not null").groupBy(
        F.when(F.col("by_rule") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(
        F.count("*").cast("double").alias("weight"))
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    scores = propagate(host_links(located), seeds, folder).groupBy("host").agg(
        score("trust").alias("trust"), score("distrust").alias("distrust"))
    suspect = F.coalesce(F.col("distrust") > MARGIN * F.col("trust"), F.lit(False))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
