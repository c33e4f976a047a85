"""Jobs over a folder of tables: each takes the session and the folder and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm import byte_bpe, contamination, exact_dedup, kneser_ney, repetition, secrets, shingle_join, site_style, substring_dedup, token_alignment, toxicity, warc
from palimpsest.session import checkpoint_root, work_path
from palimpsest.sources.tables import scan


def perplexity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of the trusted ones, and whether it is kept."""
    trusted = scan(spark, root, "labels").where("quality = 1")
    return kneser_ney.quality_by_perplexity(scan(spark, root, "documents"), trusted)


def repetition_filter(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition figures of each document, and whether it is kept."""
    out = repetition.repetition_rules(scan(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "covered_chars", "longest_repeat")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents, with substituted words allowed."""
    checkpoint_root(spark)
    return contamination.contaminated(scan(spark, root, "documents"), scan(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count of each document and the smallest document it is linked with."""
    return shingle_join.near_duplicates(scan(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts and a digest of those the fixed patterns find, and all spans."""
    found = secrets.find_secrets(scan(spark, root, "documents"))
    fixed = F.filter("found", lambda s: s.kind != "tagged")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page and its length in code points."""
    out = site_style.main_texts(scan(spark, root, "pages"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    folder = work_path(spark, "pages-warc")
    records = warc.read_archive(warc.write_archive(scan(spark, root, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that an earlier document holds too, and a digest of the rest."""
    out = substring_dedup.remove_repeats(scan(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels; the other third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    checkpoint_root(spark)
    out = toxicity.score_texts(scan(spark, root, "documents"), scan(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted, "words")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of what they decode to."""
    return byte_bpe.token_digests(scan(spark, root, "documents"), byte_bpe.read_ranks())


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of those with the same text but for white space stays."""
    return exact_dedup.find_copies(scan(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Groups in which two tokenizers' tokens of each document meet, and how common their links are in all documents."""
    out = token_alignment.align_tokens(scan(spark, root, "documents"), *token_alignment.read_tokenizers(), digest=True)
    first = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return out.select(*first, F.col("groups").alias("groups_sha256"))
