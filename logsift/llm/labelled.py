"""Tell document rows apart, and choose a bounded sample of labelled ones to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A part from 0 to ``folds`` - 1 that depends on the document id alone; a null id is an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def text_key(doc_id: str, text: str) -> Column:
    """A number for a document row that follows from its id and text, also when ids repeat or are null."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text))


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, per_class: int, folds: int, held_out: int) -> DataFrame:
    """Texts with their 0/1 label: at most ``per_class`` documents of each class, none of the held-out fold.

    The documents with the smallest id hashes are taken, so the choice is
    repeatable. A document labelled more than once counts as 1 if any label says so; null labels are left
    out. Returns ``text`` and ``label``.
    """
    known = (
        labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(target).cast("int").alias("label"))
    )
    part = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
    chosen = F.broadcast(part(0).unionAll(part(1)))  # at most 2 * per_class rows of two numbers
    texts = docs.select(F.col("doc_id").alias("labelled_id"), "text")
    return texts.join(chosen, "labelled_id").dropDuplicates(["labelled_id"]).select("text", "label")
