"""Jobs over the tables of a corpus folder, one for each operator.

Each takes the session and the folder that holds ``documents.parquet`` and
the other corpus tables, works on whole tables, and returns a row per document,
page or conversation with digests of what the operator made of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logsift.llm import bpe, digest_index, license_scan, phrase_index, quality, sharding, suffix_tree_lm, token_alignment, toxicity, vector_codes, warc
from logsift.llm.near_duplicates import near_duplicate_groups


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it repeats."""
    found = phrase_index.benchmark_overlap(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays."""
    return digest_index.duplicate_groups(table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its shard of 40 and its slot there, in a random order with shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffled_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page, its record in archives that are written and read back."""
    records = warc.read_archives(warc.write_archives(table(spark, sf_dir, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the quality that its nearest labelled documents speak for."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.quality_scores(docs, table(spark, sf_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how toxic its text is."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, table(spark, sf_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its group of near copies."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how probable its text is under a model of the other documents."""
    return suffix_tree_lm.suffix_tree_scores(table(spark, sf_dir, "documents"))


def vector_compression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector, the code that stands for it and how far off that is."""
    codes = vector_codes.compressed_vectors(table(spark, sf_dir, "embeddings"))
    digits = F.transform("code", lambda number: F.lower(F.lpad(F.hex(number), 2, "0")))
    return codes.withColumn("code", F.concat_ws("", digits))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers meet in its text."""
    return token_alignment.token_alignment(table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the licenses that it names or quotes."""
    return license_scan.license_labels(table(spark, sf_dir, "documents"))
