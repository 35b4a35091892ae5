"""The corpus pipeline: from raw documents to tokenised training text.

STAGES lists the steps. Each takes the session, the documents so far and the
folder of the input tables, and returns documents again; the last one adds
their token ids. ``run`` applies them in order and stores each result, so a
stage starts from finished files.

Documents travel as one column beside what a stage works on, so they may have
columns of any name. A null or empty text is dropped by the quality rules; the
other stages keep it, with nothing to compare, cut or count. An empty table
stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import byte_bpe, jaccard_join, quality_rules, source_mix, suffix_dedup
from brickyard.session import run_dir


ROW = "row"


def beside(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the documents, and each whole document as the column ``ROW``."""
    return docs.select(*columns, F.struct(*docs.columns).alias(ROW))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    rules = quality_rules.order_rules(docs)
    return quality_rules.judge(beside(docs, "text"), rules).where("kept").select(f"{ROW}.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies: four fifths of 5-word windows alike.

    Rows are numbered first, so that of rows with one id, too, only one of each group stays.
    """
    stored = f"{run_dir(spark, 'near-copies')}/numbered"
    beside(docs).withColumn("number", F.monotonically_increasing_id()).write.mode("overwrite").parquet(stored)
    numbered = spark.read.parquet(stored)
    texts = numbered.select("number", F.col(ROW)["doc_id"].alias("doc_id"), F.col(ROW)["text"].alias("text"))
    grouped = jaccard_join.join(texts, id_column="number", words=5, percent=80).select(
        F.col("doc_id").alias("number"), "component_id")
    first = (texts.select("number", "doc_id").join(grouped, "number").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "number"))["number"].alias("number")))
    return numbered.join(first, "number", "left_semi").select(f"{ROW}.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that occur earlier; drops documents of which nothing is left.

    A character of which only some bytes were cut goes as a whole.
    """
    left = suffix_dedup.dedup(docs, carry=docs.columns, whole_characters=True)
    columns = [F.col("kept").cast("string").alias("text") if c == "text" else F.col("row")[c].alias(c)
               for c in docs.columns]
    return left.where("n_bytes = 0 or length(kept) > 0").select(columns)


def sample_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics reach flatter shares of all tokens.

    A document drawn several times gives as many rows, so small groups grow as much as large ones shrink.
    """
    labelled = source_mix.label(beside(docs, "doc_id", "text", "source", "lang"), source_mix.fit_topics(docs))
    drawn = source_mix.mix(labelled).select(ROW, F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return drawn.select(f"{ROW}.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids`` by the multilingual rank file in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, byte_bpe.Vocabulary.read(ranks))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", sample_to_target_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
