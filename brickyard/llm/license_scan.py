"""Finds licence notices in documents: set phrases, and text blocks that hold a known notice.

Phrases are looked up word by word. Notices are found by a set-similarity join
between the word sets of notices and of text blocks: a block matches if it holds at
least ``CONTAINMENT`` of a notice's different words. Blocks are word windows that
overlap by the longest notice, so any notice lies whole in one of them.

All words are ordered by the number of documents that hold them, rarest first.
A notice of n words that needs m of them in a block shares at least one of its
n - m + 1 rarest words with every matching block (prefix filter), the block holds at
least m of the notices' words (length filter), and from the first shared word on
both must have m words left (position filter). Pairs that pass are compared word
by word, so the result is exact; few documents hold such a rare word at all.

Words are lower-cased runs of ASCII letters, digits and other than ASCII characters.

Defined cases: a null text counts as empty and has no words; such documents have no
places, labels '' and score 0. Repeated rows come out as often as they go in. Other
columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that stand for a licence wherever their words follow each other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening or naming sentences of common licences, with the label of each.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = Fraction(9, 10)

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: str) -> Column:
    """The words of a text, each between single spaces; a single space for a text without words."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _OTHER, " ")
    return F.concat(F.lit(" "), F.trim(plain), F.lit(" "))


def words(spaced_text: str) -> Column:
    """The words in order."""
    return F.when(F.length(spaced_text) > 2, F.split(F.trim(spaced_text), " ")).otherwise(F.array().cast("array<string>"))


def places(phrase: str) -> Column:
    """Where the words of ``phrase`` start in a row's ``words``, counted from 0."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: reduce(
        lambda a, b: a & b, [F.get("words", i + k) == part for k, part in enumerate(parts)]))
    # Only documents that hold the phrase as text are searched word by word.
    return F.when(F.contains("spaced", F.lit(f" {phrase} ")), starts).otherwise(F.array().cast("array<int>"))


def _words_of(notice: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", notice.lower()).split()


def word_order(docs: DataFrame, notices: list[tuple[str, str]]) -> list[str]:
    """The different words of all notices, those in the fewest documents first.

    Counted over all documents; there is one count per word of the notices.
    """
    vocabulary = sorted({w for _, notice in notices for w in _words_of(notice)})
    held = docs.select(spaced("text").alias("spaced")).select(
        F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words("spaced"))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
         containment: Fraction = CONTAINMENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with phrase places, labels and a score.

    ``n_base``, ``first_word`` and ``last_word`` tell how many phrases start in
    the text and where the first and last do, ``base_labels`` which they are;
    ``labels`` has those and the labels of the notices found. ``score`` is 1
    for a document with a phrase, else the highest share of a notice found in
    a block, 0 below ``containment``.
    """
    order = word_order(docs, notices)
    rank = {w: i for i, w in enumerate(order)}
    sets = [(label, sorted({*_words_of(notice)}, key=rank.__getitem__)) for label, notice in notices]
    needed = [ceil(containment * len(own)) for _, own in sets]
    rarest = sorted({w for (_, own), m in zip(sets, needed) for w in own[:len(own) - m + 1]}, key=rank.__getitem__)
    longest = max(len(_words_of(notice)) for _, notice in notices)

    def texts(values: list[str]) -> Column:
        return F.array(*map(F.lit, values))

    found = {phrase: places(phrase) for phrase in phrases}
    read = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), spaced("text").alias("spaced"))
            .withColumn("words", words("spaced")))
    # In the order of the first array, so a block's words come out rarest first.
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(longest)),
                         lambda start: F.array_intersect(texts(order), F.slice("words", start + 1, 2 * longest)))
    judged = read.select(
        "doc_id", "row", F.size("words").cast("bigint").alias("n_words"),
        F.array(*found.values()).alias("places"),
        F.when(F.arrays_overlap("words", texts(rarest)), F.filter(blocks, lambda b: F.size(b) >= min(needed)))
        .alias("blocks"))
    all_places = F.flatten("places")
    base = judged.select(
        "doc_id", "row", "n_words", F.size(all_places).cast("bigint").alias("n_base"),
        F.array_min(all_places).cast("bigint").alias("first_word"),
        F.array_max(all_places).cast("bigint").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.size(F.get("places", F.lit(i))) > 0, F.lit(label))
                                  for i, label in enumerate(phrases.values())])).alias("base"),
        F.explode_outer("blocks").alias("block"))
    candidates = base.select("*", F.posexplode_outer(
        F.slice("block", F.lit(1), F.size("block") - min(needed) + 1)).alias("at", "word"))

    # One row per rare word of a notice: as few as the notices themselves, so every task gets them all.
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(own[i]).alias("word"), F.lit(i).alias("own_at"), F.lit(m).alias("needed"),
                 F.lit(label).alias("label"), texts(own).alias("notice"))
        for (label, own), m in zip(sets, needed) for i in range(len(own) - m + 1)])))
    left = F.least(F.size("notice") - F.col("own_at"), F.size("block") - F.col("at"))
    pairs = candidates.join(F.broadcast(prefixes), "word", "left")
    shared = F.when((F.size("block") >= F.col("needed")) & (left >= F.col("needed")),
                    F.size(F.array_intersect("notice", "block")))
    matched = F.when(F.col("shared") >= F.col("needed"), F.col("shared") / F.size("notice"))
    kept = ["doc_id", "row", "n_words", "n_base", "first_word", "last_word", "base"]
    per_row = (pairs.withColumn("shared", shared).withColumn("share", matched)
               .groupBy(*kept).agg(F.max("share").alias("share"),
                                   F.collect_set(F.when(F.col("share").isNotNull(), F.col("label"))).alias("more")))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return per_row.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", "more")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
