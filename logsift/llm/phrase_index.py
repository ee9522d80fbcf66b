"""Find passages of a benchmark in a training corpus with a positional inverted index.

:func:`build_index` stores every word position of every document, one segment
per few megabytes of text, so building it shuffles nothing. A search sends
blocks of phrases to all segments. In each segment a phrase starts from the
postings of its rarest word; the postings of its other words, moved by their
place in the phrase, are intersected with that list from rare to common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from logsift.llm.words import ALPHANUMERIC, hash_words, small_batches
from logsift.session import fresh_dir

WINDOW_WORDS = 10
#: Bytes of benchmark text sent to the segments at a time; each word takes 80 bytes there.
BLOCK_TEXT = 4 << 20

SEGMENT_SCHEMA = "segment long, ids array<long>, starts binary, terms binary, counts binary, gaps binary"


def build_index(docs: DataFrame, id_column: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Write the index of all texts to ``folder`` (a new shared folder by default) and return it.

    Words are lower-cased runs of ASCII letters, digits and any characters
    outside ASCII. A null or empty text is indexed without words; repeated rows
    are indexed each.
    """
    folder = folder or fresh_dir(docs.sparkSession, "phrase-index")

    def segments(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, "text"):
            words, starts = hash_words(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            gaps = np.diff(order.astype(np.uint32), prepend=np.uint32(0))
            arrays = [starts.astype(np.uint32), terms, counts.astype(np.uint32), gaps]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64()))]
                + [pa.array([a.tobytes()], pa.binary()) for a in arrays],
                ["segment", "ids", "starts", "terms", "counts", "gaps"],
            )
            number += 1

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(folder)


class Segment:
    """One stored segment, ready for searches."""

    def __init__(self, starts: bytes, terms: bytes, counts: bytes, gaps: bytes):
        self.starts = np.frombuffer(starts, np.uint32).astype(np.int64)
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        places = np.cumsum(np.frombuffer(gaps, np.uint32), dtype=np.uint32).astype(np.int64)
        # Postings in one sorted array: the term's number, then the position.
        self.postings = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) | places

    def find(self, phrases: np.ndarray, lengths: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number and document number of each match, and the positions of all words that matches cover.

        Every word must stand within ``slop`` positions of its place, seen from
        the phrase's rarest word; the first such position counts, and 0 finds exact
        phrases. ``phrases`` has a row of word hashes per phrase, of which the first
        ``lengths`` count.
        """
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases):
            return none, none, none
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        used = np.arange(phrases.shape[1]) < lengths[:, None]
        alive = np.flatnonzero(((self.terms[term] == phrases) | ~used).all(axis=1))
        term, used = term[alive], used[alive]
        rarest = np.argsort(np.where(used, self.counts[term], np.iinfo(np.int64).max), axis=1, kind="stable")
        rows = np.arange(len(alive))
        number = self.counts[term[rows, rarest[:, 0]]] if len(alive) else none
        row = np.repeat(rows, number)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        seed = term[row, rarest[row, 0]]
        place = self.postings[self.first[seed] + nth] & 0xFFFFFFFF
        doc = np.searchsorted(self.starts, place, "right") - 1

        def stands(row, place, doc, offset):
            """Where the phrase's word at ``offset`` stands within its bounds, and whether it does."""
            wanted = place + offset - rarest[row, 0]
            low = np.maximum(wanted - slop, self.starts[doc])
            high = np.minimum(wanted + slop, self.starts[doc + 1] - 1)
            base = term[row, offset] << 32
            found = np.searchsorted(self.postings, base + low)
            there = self.postings[np.minimum(found, len(self.postings) - 1)]
            good = (found < len(self.postings)) & (low <= high) & (there >= base + low) & (there <= base + high)
            return there & 0xFFFFFFFF, good

        for step in range(1, phrases.shape[1]):
            offset = rarest[row, step]
            good = stands(row, place, doc, offset)[1] | ~used[row, offset]
            row, place, doc = row[good], place[good], doc[good]
        covered = []
        for offset in range(phrases.shape[1]):
            own = used[row, offset]
            there = stands(row[own], place[own], doc[own], offset)[0]
            covered.append(np.where(rarest[row[own], 0] == offset, place[own], there))
        return alive[row], doc, np.unique(np.concatenate(covered))


def phrase_windows(texts: pa.Array, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's runs of ``size`` words (a shorter text is one run): text number, word hashes, length."""
    words, starts = hash_words(texts, ALPHANUMERIC)
    lengths = np.diff(starts)
    number = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(lengths)), number)
    begin = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    place = np.minimum(begin[:, None] + np.arange(size), max(len(words) - 1, 0))
    phrases = words[place] if len(words) else np.zeros((0, size), np.uint64)
    return owner, phrases, np.minimum(lengths[owner], size)


def item_blocks(items: DataFrame, item_id: str, text: str):
    """The items in blocks of about :data:`BLOCK_TEXT` bytes; a longer item stays whole."""
    size = items.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_TEXT))
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else named
        yield part.toArrow()


def phrase_matches(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", slop: int = 0) -> DataFrame:
    """Every place where a window of an item stands in a document, exactly or within ``slop`` positions.

    Returns ``id``, ``segment`` and ``place`` (the document's number there; the two tell repeated ids apart), ``n_words``, and for
    documents with matches the item names and the positions of their words.
    Each document has a row for each block of items.
    """
    spark = index.sparkSession
    found = None
    for block in item_blocks(items, item_id, text):
        names = block["item"].to_pylist()
        sent = spark.sparkContext.broadcast((names, *phrase_windows(block["text"])))

        def search(batches, sent=sent):
            names, owner, phrases, lengths = sent.value
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1).to_pylist()[0]
                    segment = Segment(row["starts"], row["terms"], row["counts"], row["gaps"])
                    phrase, doc, words = segment.find(phrases, lengths, slop)
                    docs = len(row["ids"])
                    hit: list[list[int]] = [[] for _ in range(docs)]
                    named: list[list[str]] = [[] for _ in range(docs)]
                    pairs = np.unique(doc * len(names) + owner[phrase]) if len(doc) else doc
                    for d, item in zip((pairs // max(len(names), 1)).tolist(), (pairs % max(len(names), 1)).tolist()):
                        named[d].append(names[item])
                    owner_doc = np.searchsorted(segment.starts, words, "right") - 1
                    for d in np.unique(owner_doc).tolist():
                        hit[d] = (words[owner_doc == d] - segment.starts[d]).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["ids"], pa.int64()),
                            pa.array(np.full(docs, row["segment"])),
                            pa.array(np.arange(docs)),
                            pa.array(np.diff(segment.starts)),
                            pa.array(named, pa.list_(pa.string())),
                            pa.array(hit, pa.list_(pa.int64())),
                        ],
                        ["id", "segment", "place", "n_words", "items", "hits"],
                    )

        part = index.mapInArrow(search, "id long, segment long, place long, n_words long, items array<string>, hits array<long>")
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """How much of each document stands in the benchmark, word for word.

    A document word is hit when it lies in ten consecutive words of an item, or in
    a whole shorter item. Returns one row per document row: ``doc_id, n_words,
    n_hit, items`` (sorted names, each once). Null and empty texts have no words
    and no hits; items without words match nothing; a null item id counts as
    an empty name; further columns of both tables are ignored.
    """
    matches = phrase_matches(build_index(docs, id_column), benchmark)
    return matches.groupBy("segment", "place").agg(
        F.first("id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("segment", "place")
