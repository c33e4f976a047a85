"""Preparation of a text corpus in stages, each over all that the one before kept.

A stage takes the session, the documents and the folder of tables, and returns
documents with the same columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm import byte_bpe, contamination, kneser_ney, secrets, shingle_join
from palimpsest.session import checkpoint_root, work_path
from palimpsest.sources.tables import scan


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose perplexity under a model of trusted text is beyond their language's limit."""
    scored = kneser_ney.quality_by_perplexity(docs, scan(spark, sf_dir, "labels").where("quality = 1"))
    return docs.join(scored.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    copies = shingle_join.near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    checkpoint_root(spark)
    leaks = contamination.contaminated(docs, scan(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew."""
    out = secrets.redact_secrets(docs)
    changed = F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, little-endian 32-bit integers, and how many there are."""
    out = byte_bpe.encode(docs, byte_bpe.read_ranks())
    return out.select("doc_id", "lang", "source", "ids", F.expr("cast(octet_length(ids) div 4 AS bigint)").alias("n_tokens"))


STAGES = [
    ("quality", keep_fluent),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", leave_out_benchmarks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored and read again."""
    docs = scan(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
