"""Exact de-duplication with an index of live text digests that can grow and shrink.

The index is split by digest. Each part keeps its digests in buckets, with a
cuckoo filter of short fingerprints in front: a miss proves a digest new, a hit
is verified in the bucket. When a filter overflows, a larger one is built
from the stored digests. Copies are combined where they are read, so a text
that makes up much of a corpus sends a row per read batch, not per copy.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from logsift.llm.labelled import text_key
from logsift.session import fresh_dir

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
LAST = 2**63 - 1  # orders a missing id behind all others

ENTRY_SCHEMA = "digest binary, copies long, length long, keep_id long, keep_row long"


class CuckooFilter:
    """Fingerprints of 16 bits, four to a slot; an item may be in either of two slots."""

    KICKS = 200

    def __init__(self, slots: int = 256):
        self.slots: list[list[int]] = [[] for _ in range(slots)]  # a power of two

    def places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") | 1 << 16
        first = int.from_bytes(digest[2:10], "little") % len(self.slots)
        return mark, first, self.other(first, mark)

    def other(self, slot: int, mark: int) -> int:
        return slot ^ (mark * 0x5BD1E995 % len(self.slots))

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self.places(digest)
        return mark in self.slots[first] or mark in self.slots[second]

    def add(self, digest: bytes) -> bool:
        """False when the filter is full: then a moved fingerprint has no place and the filter must be rebuilt."""
        mark, slot, second = self.places(digest)
        if len(self.slots[slot]) >= 4:
            slot = second
        for kick in range(self.KICKS):
            if len(self.slots[slot]) < 4:
                self.slots[slot].append(mark)
                return True
            here = self.slots[slot]
            here[kick % 4], mark = mark, here[kick % 4]
            slot = self.other(slot, mark)
        return False

    def remove(self, digest: bytes) -> None:
        """Take out one fingerprint of a digest that is known to be in the filter."""
        mark, first, second = self.places(digest)
        self.slots[first if mark in self.slots[first] else second].remove(mark)


class DigestPart:
    """One part of the index: live digests with what is known of their copies."""

    def __init__(self) -> None:
        self.size = 0
        self.resize(256)

    def resize(self, slots: int) -> None:
        """Build the filter and the buckets anew from the stored entries, larger until all fit."""
        stored = list(self.entries()) if self.size else []
        while True:
            self.filter = CuckooFilter(slots)
            if all(self.filter.add(entry[0]) for entry in stored):
                break
            slots *= 2
        self.buckets: list[list[list]] = [[] for _ in range(slots)]
        for entry in stored:
            self.bucket(entry[0]).append(entry)

    def entries(self):
        return (entry for bucket in self.buckets for entry in bucket)

    def bucket(self, digest: bytes) -> list[list]:
        return self.buckets[int.from_bytes(digest[10:18], "little") % len(self.buckets)]

    def find(self, digest: bytes) -> list | None:
        if digest not in self.filter:
            return None
        return next((entry for entry in self.bucket(digest) if entry[0] == digest), None)

    def insert(self, digest: bytes, copies: int, length: int, keep_id: int, keep_row: int) -> None:
        entry = self.find(digest)
        if entry is None:
            self.bucket(digest).append([digest, copies, length, keep_id, keep_row])
            self.size += 1
            if not self.filter.add(digest):
                self.resize(2 * len(self.buckets))
        else:
            entry[1] += copies
            if (-length, keep_id, keep_row) < (-entry[2], entry[3], entry[4]):
                entry[2:] = [length, keep_id, keep_row]

    def delete(self, digest: bytes) -> bool:
        entry = self.find(digest)
        if entry is None:
            return False
        self.bucket(digest).remove(entry)
        self.filter.remove(digest)
        self.size -= 1
        return True


def text_digests(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Digest and length of every text: ``row`` (unique), ``id``, ``key`` (:func:`text_key`), ``digest``, ``length`` in code points.

    The digest is the SHA-256 of the text without spaces, tabs and line ends; a null
    counts as empty. The rows are written to the shared folder once, so that later
    steps see the same row numbers.
    """

    def digests(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1)
            found = [hashlib.sha256((t.as_py() or "").encode().translate(None, SPACES)).digest() for t in texts]
            length = [len(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + batch.num_rows), pa.int64()), batch.column(0), batch.column(2), pa.array(found, pa.binary()), pa.array(length, pa.int64())],
                ["row", "id", "key", "digest", "length"],
            )
            row += batch.num_rows

    schema = "row long, id long, key long, digest binary, length long"
    folder = fresh_dir(docs.sparkSession, "text-digests")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), text_key(id_column, text).alias("key"))
    rows.mapInArrow(digests, schema).write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def _combined(batches):
    """Copies in the same batch as one addition, its best row first in (length, id, row)."""
    for batch in batches:
        best: dict[bytes, list] = {}
        for row, ident, digest, length in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "digest", "length"))):
            mine = (-length, LAST if ident is None else ident, row)
            entry = best.setdefault(digest, [0, mine])
            entry[0] += 1
            entry[1] = min(entry[1], mine)
        rows = [(d, n, -length, ident, row) for d, (n, (length, ident, row)) in best.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.binary()] + [pa.int64()] * 4)],
            ["digest", "copies", "length", "keep_id", "keep_row"],
        )


def update_index(additions: DataFrame, index: DataFrame | None = None, removals: DataFrame | None = None) -> DataFrame:
    """The live digests after ``removals`` (column ``digest``) and then ``additions`` (from :func:`text_digests`).

    Returns an entry per live digest: number of copies, and length, id and row of the copy to keep:
    the longest, then the smallest id (a null id last), then the first row. Removing a digest that
    is not live does nothing.
    """
    changes = additions.mapInArrow(_combined, ENTRY_SCHEMA).withColumn("step", F.lit(2))
    if index is not None:
        changes = changes.unionByName(index.withColumn("step", F.lit(0)))
    if removals is not None:
        changes = changes.unionByName(removals.select("digest").withColumn("step", F.lit(1)), allowMissingColumns=True)

    def apply(batches):
        part = DigestPart()
        for batch in batches:
            for *entry, step in zip(*(column.to_pylist() for column in batch.columns)):
                if step == 1:
                    part.delete(entry[0])
                else:
                    part.insert(*entry)
        live = list(part.entries())
        for at in range(0, len(live), 10_000):
            columns = list(zip(*live[at : at + 10_000]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [pa.binary()] + [pa.int64()] * 4)],
                ["digest", "copies", "length", "keep_id", "keep_row"],
            )

    return changes.repartition("digest").sortWithinPartitions("step").mapInArrow(apply, ENTRY_SCHEMA)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Which copy of each text stays, one row per document row.

    Texts are equal when they differ in white space only. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` (true for exactly one row of a group, also
    among repeated rows) and ``text_sha256``. All empty and null texts form one group.
    """
    rows = text_digests(docs, id_column, text)
    return rows.join(update_index(rows), "digest").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("keep_id") < LAST, F.col("keep_id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = text_digests(docs, id_column, text)
    kept = rows.join(update_index(rows).select(F.col("keep_row").alias("row")), "row").select(F.col("key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", text_key(id_column, text))
    # Rows that repeat id and text share a key.
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)
