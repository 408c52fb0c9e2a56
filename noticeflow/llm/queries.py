"""Corpus jobs over a folder of Parquet tables: one function of (spark, folder) each.

Jobs that use a tokenizer take the folder of its files, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm import (
    bpe_sql, decontamination, fingerprints, mixing, near_duplicates, page_text, quality_rules, repeated_text, token_alignment,
    token_counts, token_files, url_rules,
)
from noticeflow.sources.store import new_work_dir

PAGE_RULES = (
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the allow and block list lets through."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), PAGE_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token files, read them back, and give each
    document's place in the token stream with a checksum of its ids."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path,
                                  _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give checksums of both."""
    ranks = _tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return bpe_sql.encode(_table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that domains reach their target weights."""
    return mixing.mix(_table(spark, folder, "documents"), _table(spark, folder, "labels"), keep=["doc_id"]).select(
        "doc_id", "n_tokens", *[F.col("shares")[k].alias(f"{d}_share") for k, d in enumerate(mixing.DOMAINS)], "rate", "copies")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.decontaminate(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    found = token_alignment.align(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
                                  _tokenizer(tokenizer_dir, "piece_bpe_32k.model"), groups=lambda g: F.when(g == "", "").otherwise(F.sha2(g, 256)))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
