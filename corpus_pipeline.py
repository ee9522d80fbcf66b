"""Turn a raw document table into token ids for training a language model.

Each stage reads what the one before it kept and returns the rows that stay;
the last returns their token ids. :func:`run` writes every stage's rows to the
shared folder before the next one starts, so a lost executor or a failed stage never
repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logsift.llm.bpe import round_trip
from logsift.llm.digest_index import without_duplicates
from logsift.llm.labelled import text_key
from logsift.llm.near_duplicates import near_duplicate_groups
from logsift.llm.phrase_index import benchmark_overlap
from logsift.llm.quality import quality_scores
from logsift.llm.queries import table
from logsift.session import fresh_dir

LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled neighbours speak for them."""
    scored = quality_scores(docs, table(spark, sf_dir, "labels"), names=("_quality", "_held_out"))
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return without_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    keyed = docs.withColumn("_row_key", text_key("doc_id", "text"))
    first = near_duplicate_groups(keyed, "_row_key").where("doc_id = component_id").select(F.col("doc_id").alias("_row_key"))
    return keyed.join(first, "_row_key", "left_semi").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    keyed = docs.withColumn("_row_key", text_key("doc_id", "text"))
    found = benchmark_overlap(keyed, table(spark, sf_dir, "benchmark"), "_row_key")
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_row_key"))
    return keyed.join(hit, "_row_key", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return round_trip(docs, with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark decontamination", free_of_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
