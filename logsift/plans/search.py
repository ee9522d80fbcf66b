"""Finding lines by their words, with a stored index.

The log is cut into chunks of :data:`CHUNK_LINES` lines of a file. The index says for each word in which
chunks it stands, sorted by word, so a search reads only the pages of its own words. Only lines of
chunks that hold all words of a search are then opened.

An update indexes the files that the index lacks into a part of its own and then lists those
files. A part without a file list is not read, so a stopped update is simply done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans.ingest import within_ids
from logsift.session import checkpointed, fresh_dir, path_exists, stored
from logsift.sources import tables
from logsift.sources.collection import one_per_line, visible_lines

CHUNK_LINES = 1024

SEARCHES = ("timeout lock", "connection refused", "処理が完了しました")

# A longest run of letters and numbers of any script (a Java regex).
WORD = r"[\p{L}\p{N}]+"

WORDS_SCHEMA = "word long, file_id long, chunk long"


def words_of(text: Column) -> Column:
    """The distinct words of a text. Only A-Z count as a-z; other letters compare exactly."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.array_distinct(F.regexp_extract_all(F.translate(text, letters.upper(), letters), F.lit(WORD), F.lit(0)))


def _chunk() -> Column:
    return F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk")


def _parts(spark: SparkSession, index_dir: str) -> DataFrame | None:
    """The indexed files with the part that holds each; ``None`` for a new index."""
    path = f"{index_dir}/files"
    return spark.read.schema("file_id long, part string").parquet(path) if path_exists(spark, path) else None


def update_text_index(spark: SparkSession, tables_dir: str, index_dir: str) -> bool:
    """Add the files of ``log_lines`` that the index lacks; returns whether there were any."""
    lines = tables.log_lines(spark, tables_dir)
    new, known = lines.select("file_id").distinct(), _parts(spark, index_dir)
    if known is not None:
        new = new.join(known, "file_id", "left_anti")
    new = checkpointed(new)
    within = within_ids(new)
    if within is None:
        return False
    part = f"part={uuid.uuid4().hex}"
    held = lines.where(within).join(new, "file_id", "left_semi")
    held = held.select("file_id", _chunk(), F.explode(words_of(F.col("value"))).alias("text"))
    held = held.select(F.xxhash64("text").alias("word"), "file_id", "chunk").distinct()
    held.sortWithinPartitions("word", "file_id", "chunk").write.parquet(f"{index_dir}/words/{part}")
    new.write.parquet(f"{index_dir}/files/{part}")
    return True


def chunks_holding(spark: SparkSession, index_dir: str, searches: Sequence[Sequence[str]]) -> DataFrame:
    """``file_id`` and ``chunk`` wherever all words of one of the ``searches`` stand in the same chunk."""
    parts = [row.part for row in _parts(spark, index_dir).select("part").distinct().collect()]  # one for each update
    index = spark.read.schema(WORDS_SCHEMA).parquet(*[f"{index_dir}/words/part={part}" for part in parts])
    terms = F.array(*(F.struct(F.lit(n).alias("search"), F.lit(w).alias("text")) for n, words in enumerate(searches) for w in words))
    terms = spark.range(1).select(F.inline(terms)).select("search", F.xxhash64("text").alias("word"))
    sizes = F.array(*(F.lit(len(words)) for words in searches))
    hashes = [row.word for row in terms.collect()]
    found = index.where(F.col("word").isin(hashes)).join(F.broadcast(terms), "word").groupBy("search", "file_id", "chunk").count()
    return found.where(F.col("count") == F.get(sizes, F.col("search"))).select("file_id", "chunk").distinct()


def log_text_search(
    spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, index_dir: str | None = None
) -> DataFrame:
    """Lines that hold every word of a search: ``(search, line_id, file_id, host, line_no, value)``.

    Words count whole, in any order. A search without words finds nothing and repeated ones
    count once. The index in ``index_dir`` is brought up to date first and can serve later searches.
    """
    index_dir = index_dir or fresh_dir(spark, "text-index")
    update_text_index(spark, tables_dir, index_dir)
    given = [F.struct(F.lit(text).alias("search"), words_of(F.lit(text)).alias("words")) for text in dict.fromkeys(searches)]
    wanted = spark.range(1).select(F.inline(F.array(*given))).where(F.size("words") > 0).collect() if given else []
    lines = tables.log_lines(spark, tables_dir)
    chunks = within = None
    if wanted and _parts(spark, index_dir) is not None:
        chunks = stored(chunks_holding(spark, index_dir, [row.words for row in wanted]), "chunks")
        within = within_ids(chunks)
    if within is None:
        return lines.limit(0).select(F.lit("").alias("search"), "line_id", "file_id", "host", "line_no", "value")
    opened = lines.where(within).withColumn("chunk", _chunk()).join(chunks, ["file_id", "chunk"], "left_semi")
    terms = F.array(*(F.struct(F.lit(r.search).alias("search"), F.array(*map(F.lit, r.words)).alias("words")) for r in wanted))
    held = lambda words: F.forall(words, lambda word: F.array_contains(F.col("held"), word))
    hits = visible_lines(opened, tables.log_files(spark, tables_dir)).withColumn("held", words_of(F.col("value")))
    hits = hits.withColumn("hit", F.explode(F.filter(terms, lambda term: held(term["words"]))))
    return one_per_line(hits.select("hit.search", "line_id", "file_id", "host", "line_no", "value"))
