"""Preparing a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept, and writes its own as
Parquet to the shared work folder, so a lost executor never costs more than the
stage it was working on. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm import bpe_sql, mixing, near_duplicates, quality_rules, repeated_text
from noticeflow.sources.store import new_work_dir


# A passage of so many words is long; it has at least so many bytes, with words of one letter.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1
CLEAN_ONLY = {"clean": 1.0, "poor": 0.0, "toxic": 0.0}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject, those without text among them. Repeated rows all stay or all go."""
    judged = docs.withColumn("document", F.struct(*docs.columns)).select("document", "text")
    kept = quality_rules.judge_quality(judged, id_col="document").where("kept")
    return kept.select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one row of each group of near duplicates: the one with the smallest id, or with none if no row has an id.

    Repeated rows, and rows without an id, are members like all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    rows = docs.withColumn("_member", key)
    found = near_duplicates.near_duplicates(rows, id_col="_member")
    others = found.where(F.col("component_id") != F.col("_member")).select("_member").distinct()
    return rows.join(others, "_member", "left_anti").dropDuplicates(["_member"]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that occur in several places out of the texts.

    A cut that would split a character leaves its bytes out as well.
    """
    row = docs.withColumn("document", F.struct(*docs.columns)).select("document", "text")
    found = repeated_text.remove_repeats(row, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS, id_col="document")
    text = F.when(F.size("removed") == 0, F.col("document.text")).otherwise(F.try_validate_utf8(F.col("kept").cast("string")))
    clean = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    new = {"text": F.when(F.col("document.text").isNotNull(), clean)}
    new["n_chars"] = F.when(F.size("removed") == 0, F.col("document.n_chars")).otherwise(F.length(new["text"]))
    return found.select(*[new.get(c, F.col(f"document.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the target weights of the domains ask for: all tokens from the clean domain.

    Repeated rows are judged alike, each for itself; a null text has no tokens and counts as clean as an empty one.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), CLEAN_ONLY, keep=["document"])
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to. A null text counts as empty and has no ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe_sql.encode(docs, ranks, decoded=True).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("domain mixing", mix_domains),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    root = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
