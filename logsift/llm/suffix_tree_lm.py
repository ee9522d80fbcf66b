"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one or two words, whichever words these are. A state lists every word that
followed its context at least twice. It stays only where its words differ from those
after its own suffix by more than they cost to store, and where that suffix stays too. A word is scored in the
longest state that fits; words that a state does not list take what it leaves
over from the next shorter one, down to the word frequencies of the corpus.

A text's log probability is a sum over its words, pairs and triples, as each of these adds
a fixed amount to what the shorter ones say. So the amounts are rows of a table, joined to the
texts' runs of words. Those of the most frequent runs, which a share of the corpus bounds in number, go to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from logsift.llm.labelled import fold
from logsift.llm.words import hash_words, mix, small_batches
from logsift.session import fresh_dir, remove_dir

END = np.int64(-1)  # the token behind each text's last word
WORD_SHARE = 2e-7  # words at least this frequent are sent to tasks: at most 5,000,000
RUN_SHARE = 2e-7  # so are the amounts of pairs and triples this frequent: at most 5,000,000 of each
LEAST_COUNT = 2  # a state lists words that followed it this often, whatever the size of the corpus
DISCOUNT = 0.75
FILTER_BITS = 28
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts with an end behind each, and where each text starts."""
    words, starts = hash_words(texts)
    number = np.arange(len(starts))
    found = np.full(len(words) + len(starts) - 1, END)
    found[np.arange(len(words)) + np.repeat(number[:-1], np.diff(starts))] = words.view(np.int64)
    return found, starts + number


def _counted(batches):
    for batch in small_batches(batches, "text"):
        word, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["token", "n"])


def runs(code: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each run of ``length`` tokens inside a text ends, and its tokens from first to last."""
    nth = np.arange(len(code)) - np.repeat(starts[:-1], np.diff(starts))
    last = np.flatnonzero(nth >= length - 1)
    return last, [code[last - back] for back in range(length - 1, -1, -1)]


def run_keys(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each run."""
    key = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.view(np.uint64))
    return key.view(np.int64)


def distinct(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, and how often the key occurs. A key may come more than once, with a part of its count.

    Sorts the upper bits of the keys with their places in the lower ones, which is much faster than sorting places by key.
    """
    bits = len(key).bit_length()
    order = np.sort(key >> bits << bits | np.arange(len(key))) & ((1 << bits) - 1)
    found = key[order]
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(key)])
    return order[first], np.diff(first, append=len(key))


def keyed(table: DataFrame, *columns: str) -> DataFrame:
    """``key`` of the run in ``columns``, with the table's ``n`` and ``value``."""

    def add(batches):
        for batch in batches:
            key = run_keys([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("n"), batch.column("value")], ["key", "n", "value"])

    return table.select(*columns, "n", "value").mapInArrow(add, "key long, n long, value double")


def key_filter(table: DataFrame) -> np.ndarray:
    """Bits of a fixed number that are set for all keys of the table, and for few others while it is small."""
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = table.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class Words:
    """The counts of frequent words, and the log of what each leaves to plain frequencies as a context."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count("n"), F.sum((F.col("n") == 1).cast("long"))).first()
        self.total, self.kinds, once = (int(v or 0) for v in total)
        self.unknown = (once + 0.5) / (self.total + 1)
        frequent = counts.where(F.col("n") >= max(1, WORD_SHARE * self.total)).toArrow().sort_by("token")
        self.words, self.counts = pd.Index(frequent["token"].to_numpy()), frequent["n"].to_numpy()
        self.ranks = np.empty(len(self.words), np.int64)
        self.ranks[np.argsort(-self.counts, kind="stable")] = np.arange(len(self.words))
        self.rest = np.zeros(len(self.words))

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts (0 for words that tasks don't know), codes, and log probabilities with what the word leaves as a context.

        The code of a frequent word is its rank, which takes few bytes in a shuffle; others keep their hash.
        """
        if not len(self.words):
            return np.zeros(len(found), np.int64), found, np.zeros(len(found))
        place = self.words.get_indexer(found)
        known = place >= 0
        n, rank = self.counts[place], self.ranks[place]
        value = np.log((n + 1) / (self.total + self.kinds) * (1 - self.unknown)) + self.rest[rank]
        return np.where(known, n, 0), np.where(known, rank, found), np.where(known, value, 0.0)

    def root(self, n: Column) -> Column:
        """Log probability of known words by their count; what is left is for all unknown words together."""
        return F.log((n + 1) / F.lit(float(max(self.total + self.kinds, 1))) * F.lit(1 - self.unknown))


def count_runs(train: DataFrame, words, length: int, pairs=None) -> DataFrame:
    """Runs of ``length`` tokens (``a, b`` or ``a, b, c``) seen often enough. ``pairs`` tells which pairs are."""
    names = list("abc"[:length])

    def count(batches):
        for batch in small_batches(batches, "text"):
            found, starts = tokens(batch.column("text"))
            _, columns = runs(words.value.look_up(found)[1], starts, length)
            if pairs is not None:
                often = may_hold(pairs.value, run_keys(columns[:2])) & may_hold(pairs.value, run_keys(columns[1:]))
                columns = [c[often] for c in columns]
            first, n = distinct(run_keys(columns))
            yield pa.RecordBatch.from_arrays([pa.array(c[first]) for c in columns] + [pa.array(n)], [*names, "n"])

    counted = train.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def with_states(table: DataFrame, context: list[str], total: int) -> DataFrame:
    """Adds each word's log probability (``listed``), what its state leaves over (``rest``) and whether the state stays.

    Needs ``n``, the context's count ``seen``, and ``below``, the word's log probability in the shorter context.
    """
    state = Window.partitionBy(*context)
    n, seen, below, listed = (F.col(c) for c in ("n", "seen", "below", "listed"))
    table = table.withColumn("listed", F.log((n - DISCOUNT) / seen))
    # Words that are not listed keep their proportions in the shorter context.
    left = (1 - F.sum(F.exp(listed)).over(state)) / F.greatest(1 - F.sum(F.exp(below)).over(state), F.lit(1e-9))
    table = table.withColumn("rest", F.log(left))
    gain = F.sum(n * (listed - below)).over(state) + (seen - F.sum(n).over(state)) * F.col("rest")
    # A state must save more than half a logarithm of the corpus size for each word that it lists.
    return table.withColumn("stays", gain > 0.5 * float(np.log(max(total, 2))) * F.count("n").over(state))


def stored(table: DataFrame, folder: str) -> DataFrame:
    """The table written to a new folder and read back. What was shuffled for it leaves the executors' disks at once."""
    spark = table.sparkSession
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        table.write.parquet(folder)
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(table.schema).parquet(folder)


def pair_states(train: DataFrame, counts: DataFrame, words: Words, sent) -> DataFrame:
    """All pairs seen often enough, with the state of their first word."""
    pairs = count_runs(train, sent, 2)
    pairs = pairs.join(counts.select(F.col("code").alias("b"), words.root(F.col("n")).alias("below")).hint("shuffle_hash"), "b")
    pairs = pairs.join(counts.select(F.col("code").alias("a"), F.col("n").alias("seen")), "a")
    return with_states(pairs, ["a"], words.total).select("a", "b", "n", "below", "listed", "rest", "stays")


def triple_states(train: DataFrame, pairs: DataFrame, words: Words, sent) -> DataFrame:
    """The triples that retained states of two words list."""
    often = train.sparkSession.sparkContext.broadcast(key_filter(keyed(pairs.withColumn("value", F.lit(0.0)), "a", "b")))
    triples = count_runs(train, sent, 3, often)
    shorter = pairs.where("stays").select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("listed").alias("below"))
    triples = triples.join(shorter.hint("shuffle_hash"), ["b", "c"]).join(pairs.select("a", "b", F.col("n").alias("seen")), ["a", "b"])
    return with_states(triples, ["a", "b"], words.total).where("stays").select("a", "b", "c", "n", "seen", "below", "listed", "rest")


def suffix_tree_scores(docs: DataFrame, folds: int = 7, held_out: int = 2, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the tree and under plain word counts.

    Learns from all documents outside the held-out fold. Returns per document row ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score`` (add-one word frequencies) and ``score``. Words the corpus
    lacks count as one further word in both. A null or empty text is just its end; without
    documents to learn from every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    train = rows.where(fold("id", folds) != held_out).select("text")
    steps = fresh_dir(spark, "suffix-tree-steps")
    counts = train.mapInArrow(_counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts, f"{steps}/word-counts")
    words = Words(counts)
    coder = spark.sparkContext.broadcast(words)

    def coded(batches):
        for batch in batches:
            code = coder.value.look_up(batch.column("token").to_numpy())[1]
            yield pa.RecordBatch.from_arrays([pa.array(code), batch.column("n")], ["code", "n"])

    counts = counts.mapInArrow(coded, "code long, n long")
    pairs = stored(pair_states(train, counts, words, coder), f"{steps}/pair-states")
    triples = stored(triple_states(train, pairs, words, coder), f"{steps}/triple-states")

    # What each run adds to the shorter ones. A context's rest counts wherever the context stands, as a token always follows.
    rests = pairs.where("stays").groupBy("a").agg(F.first("rest").alias("rest"))
    frequent = rests.where(F.col("a").between(0, len(words.words) - 1)).toArrow()
    words.rest[frequent["a"].to_numpy()] = frequent["rest"].to_numpy()
    added = F.col("listed") - F.col("rest") - F.col("below")
    long_rests = triples.groupBy("a", "b").agg(F.first("seen").alias("n"), F.first("rest").alias("value"))
    of_pairs = pairs.where("stays").select("a", "b", "n", added.alias("value")).unionByName(long_rests)
    amounts = keyed(of_pairs, "a", "b").groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"))
    amounts = stored(amounts.unionByName(keyed(triples.withColumn("value", added), "a", "b", "c")), fresh_dir(spark, "run-amounts"))
    unknown = float(np.log(words.unknown))
    rare = counts.where(~F.col("code").between(0, len(words.words) - 1)).join(rests.withColumnRenamed("a", "code"), "code", "left")
    more = words.root(F.col("n")) + F.coalesce("rest", F.lit(0.0)) - unknown
    rare = rare.select(F.col("code").alias("key"), F.log10(F.col("n") + 1).alias("base"), more.alias("value"))
    rare = stored(rare, fresh_dir(spark, "rare-words"))
    remove_dir(spark, steps)  # scoring needs its disk space
    top = amounts.where(F.col("n") >= RUN_SHARE * words.total).select("key", "value").toArrow().sort_by("key")
    sent = spark.sparkContext.broadcast((words, key_filter(amounts), pd.Index(top["key"].to_numpy()), top["value"].to_numpy()))
    slots = words.total + words.kinds + 1
    about = pa.struct([("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])

    def score(batches):
        """A row for each text with what is known here, and one for each of its rare words and runs.

        Words that are not known here count as unknown, which the rare words' rows then correct.
        """
        words, bits, top, amount = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, "text", 4 << 20):
            found, starts = tokens(batch.column("text"))
            n, code, value = words.look_up(found)
            number = len(starts) - 1
            doc = np.repeat(np.arange(number), np.diff(starts))
            rare = np.flatnonzero(n == 0)
            value[rare] = unknown
            owners, keys = [doc[rare]], [found[rare]]
            for length in (2, 3):
                last, columns = runs(code, starts, length)
                key = run_keys(columns)
                there = may_hold(bits, key)
                last, key = last[there], key[there]
                if len(top):
                    place = top.get_indexer(key)
                    here = place >= 0
                    value[last[here]] += amount[place[here]]
                    last, key = last[~here], key[~here]
                owners.append(doc[last])
                keys.append(key)
            sums = lambda of: np.bincount(doc, of, number)
            mine = np.arange(row, row + number)
            base = np.log10((n + 1) / slots)
            known = [batch.column("id"), pa.array(np.diff(starts)), pa.array(sums(n > 0).astype(np.int64)), pa.array(sums(base)), pa.array(sums(value))]
            names = ["key", "row", "doc"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mine), pa.array(mine), pa.StructArray.from_arrays(known, fields=list(about))], names
            )
            owner = mine[np.concatenate(owners)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(owner), pa.nulls(len(owner), about)], names
            )
            row += number

    schema = "key long, row long, doc struct<id: long, n_tokens: long, n_known: long, base: double, score: double>"
    runs_added = amounts.select("key", F.lit(None).cast("double").alias("base"), "value")
    # Each key has one row here and these spread evenly, so they are hashed and the texts' many rows need no sort.
    seen = rows.mapInArrow(score, schema).join(rare.unionByName(runs_added).hint("shuffle_hash"), "key", "left")
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (
        seen.groupBy("row")
        .agg(
            F.max("doc.id").alias("doc_id"),
            F.sum("doc.n_tokens").alias("n_tokens"),
            F.sum(zero("doc.n_known") + F.col("base").isNotNull().cast("long")).alias("n_known"),
            F.sum(zero("doc.base") + zero("base")).alias("base_score"),
            (F.sum(zero("doc.score") + zero("value")) / float(np.log(10))).alias("score"),
        )
        .select(
            "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "n_tokens", "n_known",
            F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score",
        )
    )
