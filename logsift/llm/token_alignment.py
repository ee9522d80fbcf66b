"""Align the tokens of two tokenizers and count which tokens of one end where those of the other do.

Both cut the same bytes. Every token points to the token reaching farthest to the right
among those that overlap it; doubling the pointers takes each token to the last one of its group in
few steps, however long the group is. A group's last two tokens end together and are linked.

Counts of linked id pairs cover the whole corpus. The frequent ones, bounded in number by their share of
all links, go to every task; the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from logsift.llm.bpe import byte_letters
from logsift.llm.words import small_batches
from logsift.session import checkpointed, fresh_dir

#: Pairs with at least this share of all links are sent to tasks: at most 500,000.
PAIR_SHARE = 2e-6
PIECE_CHARS = 1 << 19
#: How byte-level vocabularies cut a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def farthest_right(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token, the number of the other side's token that holds its last byte."""
    return np.searchsorted(others, ends)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the group of each token ends, for both sides.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes, rising, with the same last value.
    """
    ends = np.concatenate([a_ends, b_ends])
    over = np.concatenate([farthest_right(a_ends, b_ends) + len(a_ends), farthest_right(b_ends, a_ends)])
    pointer = np.where(ends[over] > ends, over, np.arange(len(ends)))
    while True:
        doubled = pointer[pointer]
        if np.array_equal(doubled, pointer):
            break
        pointer = doubled
    return ends[pointer[: len(a_ends)]], ends[pointer[len(a_ends) :]]


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """A text, opened by a space, in pieces that open with one too and that both tokenizers cut like the whole.

    Neither joins a space to an ASCII letter before it.
    """
    found, text, at = [], " " + text, 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while cut > 0 and not (text[cut - 1].isascii() and text[cut - 1].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 == len(text):
            break
        found.append(text[at:cut])
        at = cut
    return [*found, text[at:]]


class TokenizerPair:
    """A byte-level vocabulary (A) and one of pieces with byte fallback (B); each task opens them for itself."""

    def __init__(self, folder: str, bytes_file: str = "byte_bpe_50k.json", pieces_file: str = "piece_bpe_32k.model"):
        with open(os.path.join(folder, bytes_file), encoding="utf-8") as file:
            self.a_definition = file.read()
        with open(os.path.join(folder, pieces_file), "rb") as file:
            self.b_model = file.read()

    @cached_property
    def a(self):
        import tiktoken

        # Ids follow the order of the merges, so they serve as ranks. A special token's string is plain text.
        ranks = {token: number for number, token in enumerate(self.a_bytes) if token}
        return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """The bytes of each id of A."""
        described = json.loads(self.a_definition)
        vocabulary, special = described["model"]["vocab"], {token["id"] for token in described["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        found = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if number not in special:
                found[number] = bytes(value[letter] for letter in token)
        return found

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """The bytes of each id of B."""
        text = lambda n: self.b.id_to_piece(n).replace("▁", " ").encode()
        return [bytes([int(self.b.id_to_piece(n)[3:5], 16)]) if self.b.is_byte(n) else text(n) for n in range(self.b.vocab_size())]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))

    @cached_property
    def written(self) -> np.ndarray:
        """Decimal ids of A and then of B, each followed by a comma, a bar or a semicolon."""
        return np.array([f"{n}{mark}" for side in (self.a_bytes, self.b_bytes) for n in range(len(side)) for mark in ",|;"], object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None where the tokens don't give back a space and the text."""
        a_ids, b_ids = [], []
        for piece in pieces(text) if text else []:
            a, b = self.a.encode_ordinary(piece), self.b.encode(piece[1:])
            # A keeps all bytes, as it has a token for each of them.
            if b"".join(map(self.b_bytes.__getitem__, b)) != piece.encode():
                return None
            a_ids.append(np.array(a))
            b_ids.append(np.array(b))
        return (np.concatenate(a_ids), np.concatenate(b_ids)) if a_ids else None

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """Ids of the linked tokens of both sides, and the written groups."""
        a_ends, b_ends = np.cumsum(self.lengths[0][a]) - 1, np.cumsum(self.lengths[1][b]) - 1
        a_group, b_group = group_ends(a_ends, b_ends)
        a_last, b_last = a_ends == a_group, b_ends == b_group
        number = np.concatenate([3 * a + a_last, 3 * (b + len(self.a_bytes)) + 2 * b_last])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        return a[a_last], b[b_last], "".join(self.written[number[order]].tolist())[:-1]


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


def aligned_texts(docs: DataFrame, tokenizers: TokenizerPair, id_column: str, text: str) -> DataFrame:
    """Each document's token and group counts and its linked id pairs, written to the shared folder."""

    def align(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, "text", 4 << 20):
            out = {name: [] for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times")}
            for doc_id, value in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = tokenizers.encode(value.as_py() or "")
                none = np.zeros(0, np.int64)
                a, b, written = tokenizers.align(*ids) if ids else (none, none, None)
                pairs, times = np.unique(a << 32 | b, return_counts=True)
                counts = [len(side) for side in ids or (none, none)]
                digest = hashlib.sha256(written.encode()).hexdigest() if ids else ""
                for name, field in zip(out, [row, doc_id, *counts, len(a), digest, pairs, times.astype(np.int32)]):
                    out[name].append(field)
                row += 1
            yield pa.RecordBatch.from_pydict(out, schema)

    long = {name: pa.int64() for name in ("row", "doc_id", "n_a", "n_b", "n_groups")}
    schema = pa.schema(long | {"groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())})
    folder = fresh_dir(docs.sparkSession, "aligned-texts")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(align, ALIGNED).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(ALIGNED).parquet(folder)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, its links in the whole corpus, written to the shared folder."""

    def total(batches):
        for batch in batches:
            pair, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
            times = np.bincount(place, batch.column("times").flatten().to_numpy(), len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "n"])

    counted = aligned.select("pairs", "times").mapInArrow(total, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    folder = fresh_dir(aligned.sparkSession, "pair-counts")
    counted.write.parquet(folder)
    return aligned.sparkSession.read.schema("pair long, n long").parquet(folder)


def token_alignment(docs: DataFrame, tokenizer_folder: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how usual their links are in the corpus.

    Returns per document row ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links whose pair is the most
    frequent one of its B token), ``count_sum`` (corpus counts of the pairs over all links) and
    ``groups_sha256``. Null and empty texts, and texts that a tokenizer changes, have no
    tokens: zeros and an empty digest. Repeated rows count and come back each; further columns are
    ignored. Vocabulary files lie in ``tokenizer_folder``, by default the one in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    aligned = aligned_texts(docs, TokenizerPair(tokenizer_folder or os.environ["TOKENIZER_DIR"]), id_column, text)
    counts = pair_counts(aligned)
    highest = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("highest"))
    highest = checkpointed(highest)  # a row for each id of B
    best = np.zeros((highest.agg(F.max("b")).first()[0] or 0) + 1, np.int64)
    for row in highest.collect():
        best[row.b] = row.highest
    links = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= PAIR_SHARE * links).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast((common["pair"].to_numpy(), common["n"].to_numpy(), best))

    def look_up(batches):
        """A row for each document with what is known here, and one for each of its rare pairs."""
        known, count, best = sent.value
        for batch in batches:
            lists, rows = batch.column("pairs"), batch.column("row").to_numpy()
            owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
            pair, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(known, pair)
            here = np.append(known, -1)[place] == pair
            n = np.where(here, np.append(count, 0)[place], 0)
            sums = np.zeros((2, len(rows)), np.int64)
            np.add.at(sums[0], owner, np.where(here & (n == best[pair & 0xFFFFFFFF]), times, 0))
            np.add.at(sums[1], owner, times * n)
            rare = ~here
            none = np.zeros(int(rare.sum()), np.int64)
            # A document's own row has a key that is no pair and spreads over all partitions.
            for columns in ([rows, -1 - rows, 0 * rows, *sums], [rows[owner[rare]], pair[rare], times[rare], none, none]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "pair", "times", "best", "sum"])

    found = aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, pair long, times long, best long, sum long")
    rare = counts.where(F.col("n") < PAIR_SHARE * links).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    rare = rare.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("is_best"))
    more = lambda name, of: F.sum(F.col(name) + F.coalesce(F.col("times") * of, F.lit(0)))
    sums = found.join(rare, "pair", "left").groupBy("row").agg(more("best", F.col("is_best")).alias("n_best"), more("sum", F.col("n")).alias("count_sum"))
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
