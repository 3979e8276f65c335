"""The subpackage's jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm import (decontamination, language_id, license_scan, packing, quality_rules, quality_votes, repeated_passages, secret_scan,
                            simhash, token_counts, token_files)
from tenantlens.llm.scratch import Scratch


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file's text, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that a quarter of the documents never taught."""
    docs = _table(spark, tables_dir, "documents")
    out = language_id.held_out("doc_id", 4, 2)
    found = language_id.identify(docs, language_id.learn(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, similar ones together."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_benchmark(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to files and returns what the files hold."""
    path = Scratch(spark, "token-ids").path("blocks")
    token_files.write_ids(_table(spark, tables_dir, "documents"), path, tokenizer("word_bpe_49k.json"))
    return token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' measurements and verdict on every document."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by labels of which a fifth is never learnt from."""
    docs = _table(spark, tables_dir, "documents")
    out = language_id.held_out("doc_id", 5, 0)
    found = quality_votes.score(docs, quality_votes.learn(_table(spark, tables_dir, "labels").where(~out), docs))
    return found.select("doc_id", out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret found in the documents, by place and hash."""
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that stand earlier in the corpus are gone."""
    found = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["to"] - run["from"])
    return found.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
