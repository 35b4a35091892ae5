"""Jobs over the corpus tables: each reads its tables whole and returns one row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import (
    byte_bpe,
    fill_in_middle,
    jaccard_join,
    license_scan,
    quality_model,
    quality_rules,
    source_mix,
    suffix_dedup,
    token_alignment,
    url_trust,
    vector_links,
)
from brickyard.session import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many other embeddings each one has at a cosine of 0.9 or more, and the group these links form."""
    return vector_links.link(read(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it occurs earlier in the corpus and a digest of the rest."""
    done = suffix_dedup.dedup(read(spark, folder, "documents"), window=100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight of every document, and how often it is drawn, for flatter shares of sources, languages and
    topics.

    Labels and word counts, a few bytes per document, are stored once and serve both fitting and drawing.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    stored = run_dir(spark, "mix-labels")
    source_mix.label(docs, source_mix.fit_topics(docs)).drop("text").write.mode("overwrite").parquet(stored)
    return source_mix.mix(spark.read.parquet(stored))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: 90 % of their 3-word windows are the same."""
    return jaccard_join.join(read(spark, folder, "documents"), words=3, percent=90)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.order_rules(docs)
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by", "rules_run")


def score_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, from labels of four fifths of the labelled ones.

    Texts are read once: their statistics, a few numbers each, are stored in
    the shared folder and serve both fitting and scoring.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    stored = run_dir(spark, "text-statistics")
    read(spark, folder, "documents").select("doc_id", quality_model.features("text").alias("features")) \
        .write.mode("overwrite").parquet(stored)
    docs = spark.read.parquet(stored).withColumn("held_out", held_out)
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return quality_model.score(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by the URL rules and the links that the pages themselves hold."""
    return url_trust.judge(read(spark, folder, "pages").select("page_id", "url", "html"))


def tokenize(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them.

    ``ranks`` is a rank file; by default the multilingual one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = byte_bpe.Vocabulary.read(
        ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return byte_bpe.decode(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how strongly the linked tokens belong together.

    ``tokenizers`` is the folder with the two vocabulary files, by default the
    one that the environment variable TOKENIZER_DIR names. Texts are tokenized
    once; the links of every document are stored in the shared folder.
    """
    base = run_dir(spark, "token-links")
    files = (os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    # Groups as text are long, so only their digest is stored.
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    token_alignment.align_documents(read(spark, folder, "documents"), *files).withColumns(
        {"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups").write.parquet(f"{base}/aligned")
    aligned = spark.read.parquet(f"{base}/aligned")
    token_alignment.pair_counts(aligned).write.parquet(f"{base}/counts")
    strength = token_alignment.link_strength(aligned, spark.read.parquet(f"{base}/counts"), "row")
    return aligned.join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(read(spark, folder, "documents").select("doc_id", "text"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests of the output and of the text rebuilt from it."""
    done = fill_in_middle.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"), seed=42)
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(), 256).alias("restored_sha256"))
