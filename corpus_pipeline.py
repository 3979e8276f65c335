"""From raw documents to training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm import decontamination, packing, quality_rules, secret_scan, simhash
from tenantlens.llm.jobs import tokenizer
from tenantlens.llm.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def remove_document_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets taken out of their texts."""
    mended = secret_scan.remove_secrets(docs)
    return mended.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mended


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", remove_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, tables_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
