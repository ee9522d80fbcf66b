"""Group documents whose sets of word runs have a Jaccard similarity of 0.8 or more.

Documents that may be alike meet in units. Inside a unit a token-group matrix
does the comparing: similar documents form groups, the matrix knows the groups
whose members hold a token, and so bounds how much a document can share with any
member. Only groups whose bound reaches the threshold are opened.

Documents meet by their smallest shingle hashes, in order: similar sets agree
on long stretches of that order, so they share a run of three. Sets of up to 50 shingles
always do when they are similar enough; for larger ones the chance of a miss is below
one in ten million at similarity 0.8, and far less above.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logsift.llm.components import components
from logsift.llm.labelled import text_key
from logsift.llm.words import hash_words, mix, small_batches, windows
from logsift.session import fresh_dir

SHINGLE_WORDS = 5
SMALLEST = 50  # hashes of a set that its runs are taken from
RUN = 3
#: Documents of a unit that are compared in one task; larger units are split into pairs of blocks.
BLOCK_MEMBERS = 20_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text, each once. Fewer than five words are one shingle, no words none."""
    words, starts = hash_words(texts)
    runs = windows(words, SHINGLE_WORDS)
    sets = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        else:
            sets.append(mix(windows(words[start:end], end - start) + np.uint64(end - start)) if end > start else words[:0])
    return sets


def signatures(shingles: np.ndarray) -> np.ndarray:
    """A hash for each run of three among the smallest shingles; sets of four and five are also met by runs of two."""
    found = windows(shingles[:SMALLEST], RUN)
    return np.concatenate([found, windows(shingles, 2)]) if len(shingles) in (4, 5) else found


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """100 * intersection >= 80 * union, in whole numbers."""
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < 80 * len(large):
        return False
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[place] == small).sum())
    return 100 * common >= 80 * (len(small) + len(large) - common)


class TokenGroups:
    """Groups of linked documents, with the matrix that says which groups hold a token."""

    def __init__(self) -> None:
        self.groups: list[list[tuple[int, np.ndarray]]] = []
        self.matrix: dict[int, list[int]] = {}

    def add(self, node: int, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Put a document into a group it is linked with, or a new one; returns a link to each such group."""
        tokens = shingles.tolist()
        shared = Counter(group for token in tokens for group in self.matrix.get(token, ()))
        links, home = [], None
        for group, count in shared.items():
            if 100 * count < 80 * len(tokens):  # no member can share enough
                continue
            other = next((n for n, member in self.groups[group] if similar(shingles, member)), None)
            if other is not None:
                links.append((node, other))
                home = group if home is None else home
        if home is None:
            home = len(self.groups)
            self.groups.append([])
        self.groups[home].append((node, shingles))
        for token in tokens:
            holders = self.matrix.setdefault(token, [])
            if home not in holders:
                holders.append(home)
        return links


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def document_sets(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Per row: ``id``, ``key`` (of id and text), ``n`` shingles, ``node`` (the same for equal sets) and ``signatures``."""

    def describe(batches):
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            keys = batch.column("key").to_pylist()
            node = [int(_signed(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))))[0]) if len(s) else k for s, k in zip(sets, keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(node, pa.int64())]
                + [pa.array([_signed(signatures(s)) for s in sets], pa.list_(pa.int64()))],
                ["id", "key", "n", "node", "signatures"],
            )

    schema = "id long, key long, n long, node long, signatures array<long>"
    folder = fresh_dir(docs.sparkSession, "shingle-sets")
    keyed_texts(docs, id_column, text).mapInArrow(describe, schema).write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def keyed_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.withColumn("key", text_key("id", "text"))


def _meet(batches):
    """Among rows sorted by signature, each node with the first node of its signature."""
    last, leader = None, None
    for batch in batches:
        signature, node = (batch.column(c).to_numpy() for c in ("signature", "node"))
        if not len(node):
            continue
        first = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
        leaders = node[first]
        if signature[0] == last:
            leaders[0] = leader
        last, leader = signature[-1], leaders[-1]
        unit = np.repeat(leaders, np.diff(np.append(first, len(node))))
        pairs = np.unique(np.stack([node, unit])[:, node != unit], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["node", "unit"])


def _compare(batches):
    """Links inside each unit, from texts sorted by unit."""

    def rows():
        for batch in small_batches(batches, "text"):
            yield from zip(batch.column("unit").to_pylist(), batch.column("node").to_pylist(), shingle_sets(batch.column("text")))

    links: list[tuple[int, int]] = []
    for _, members in groupby(rows(), key=lambda row: row[0]):
        matrix = TokenGroups()
        for _, node, shingles in members:
            links += matrix.add(node, shingles)
        if len(links) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
            links = []
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def similarity_links(docs: DataFrame, sets: DataFrame, id_column: str, text: str) -> DataFrame:
    """Links ``a, b`` between nodes that connect exactly the similar ones (not every pair within a group)."""
    nodes = sets.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("signatures").alias("signatures"))
    signed = nodes.select("node", F.explode("signatures").alias("signature"))
    met = signed.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_meet, "node long, unit long")
    units = fresh_dir(docs.sparkSession, "units")
    met.unionAll(met.select("unit", "unit")).distinct().write.parquet(units)
    members = docs.sparkSession.read.schema("node long, unit long").parquet(units)

    blocks = members.groupBy("unit").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = members.join(blocks, "unit").select("node", "unit", mine.alias("mine"), other.alias("other"))
    members = members.select("node", F.xxhash64("unit", F.least("mine", "other"), F.greatest("mine", "other")).alias("unit"))
    placed = members.join(nodes.select("node", "key"), "node")
    texts = keyed_texts(docs, id_column, text).select("key", "text").join(placed, "key").select("unit", "node", "text")
    return texts.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(_compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles`` and ``component_id``, one row per document row.

    ``component_id`` is the smallest id that links lead to, the document's own included. Texts that
    are null or have no words are linked with nothing; texts of one to four words only with those of the same words.
    Null ids join groups but never name one.
    """
    sets = document_sets(docs, id_column, text)
    roots = components(similarity_links(docs, sets, id_column, text))
    rooted = sets.join(roots, "node", "left").select("id", "n", F.coalesce("root", "node").alias("root"))
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(names, "root").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")
