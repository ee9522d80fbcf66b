"""Judge document quality by the labelled documents that are most alike in a latent-semantic space.

A document is a bag of hashed words, of word shapes (which kinds of characters a word mixes) and of
words said twice in a row. A singular value decomposition of the labelled documents gives
the latent space; every document is then compared with all labelled vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logsift.llm.labelled import fold, labelled_texts
from logsift.llm.words import SPACED, hash_words, small_batches, text_bytes

WORD_TERMS, SHAPE_TERMS = 8192, 1024
TERMS = WORD_TERMS + SHAPE_TERMS + 1
DIMENSIONS = 48
NEIGHBOURS = 25
#: Labelled documents of each class that are learnt from, and so the bound of what is broadcast.
PER_CLASS = 1500
SLICE_BYTES = 2 << 20

#: The kind of each byte as a bit: lower and upper case, digits, outside ASCII, single signs, other signs.
KINDS = np.full(256, 1 << 4, np.uint16)
KINDS[[b for b in range(256) if SPACED[b] == 0]] = 0
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 4, 8
for _place, _sign in enumerate("!*#%$&|.,?-"):
    KINDS[ord(_sign)] = 1 << (5 + _place)


def term_weights(texts: pa.Array) -> np.ndarray:
    """A row of damped term counts for each text; all 0 for a text without words."""
    words, starts, begin, _ = hash_words(texts, spans=True)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * TERMS
    counts = np.bincount(doc + (words >> np.uint64(51)).astype(np.int64), minlength=(len(starts) - 1) * TERMS)
    if len(words):
        shape = np.bitwise_or.reduceat(KINDS[text_bytes(texts)[0]], begin).astype(np.int64) * 40503 % 65521 % SHAPE_TERMS
        twice = np.flatnonzero((words[1:] == words[:-1]) & (doc[1:] == doc[:-1])) + 1
        terms = np.concatenate([doc + WORD_TERMS + shape, doc[twice] + TERMS - 1])
        counts = counts + np.bincount(terms, minlength=len(counts))
    return np.log1p(counts.astype(np.float32)).reshape(-1, TERMS)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class LatentNeighbours:
    """Labelled documents as vectors in their own latent space."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, positive_share: float):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        parts = [term_weights(texts.slice(at, 200)) for at in range(0, len(texts), 200)]
        weights = np.concatenate(parts) if parts else np.zeros((0, TERMS), np.float32)
        del parts
        self.rarity = np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))).astype(np.float32)
        weights *= self.rarity
        weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
        # Randomised decomposition: a few products with a thin matrix find the leading directions.
        sketch = np.random.default_rng(3).standard_normal((TERMS, DIMENSIONS + 10), np.float32)
        for _ in range(4):
            sketch = np.linalg.qr(weights.T @ (weights @ sketch))[0]
        _, _, right = np.linalg.svd(weights @ sketch, full_matrices=False)
        self.space = (sketch @ right[:DIMENSIONS].T) * self.rarity[:, None]
        self.vectors = unit(weights @ (self.space / np.where(self.rarity > 0, self.rarity, 1)[:, None]))
        self.labels = labels.astype(np.float32)
        # The sample holds the classes in equal parts; a vote weighs what its class has in all labels.
        share = float(np.clip(self.labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        self.votes = np.where(self.labels > 0, positive_share / share, (1 - positive_share) / (1 - share)).astype(np.float32)
        self.prior = positive_share

    def score(self, texts: pa.Array) -> np.ndarray:
        """The share of the nearest labelled documents' votes for label 1, by similarity."""
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        alike = np.maximum(unit(term_weights(texts) @ self.space) @ self.vectors.T, 0)
        if alike.shape[1] > NEIGHBOURS:
            near = np.argpartition(-alike, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        else:
            near = np.broadcast_to(np.arange(alike.shape[1]), alike.shape)
        vote = np.take_along_axis(alike, near, 1) ** 4 * self.votes[near]
        total = vote.sum(axis=1)
        share = (vote * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-12, share, self.prior), 0, 1).astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> LatentNeighbours:
    """Learn from labelled documents outside the held-out fold (:func:`labelled_texts`)."""
    known = labels.where(fold("doc_id", folds) != held_out).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = labelled_texts(docs, labels, "quality", PER_CLASS, folds, held_out).toArrow()
    return LatentNeighbours(sample["text"], sample["label"].to_numpy(), 0.5 if known is None else known)


def quality_scores(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, names: tuple[str, str] = ("score", "held_out")
) -> DataFrame:
    """Every row of ``docs`` with ``score``, from 0 to 1, and ``held_out``.

    Only the text decides. A text that is null, empty or unlike all labelled ones gets the
    labels' mean, as do all texts when there are no labels. ``names`` gives the new columns other names; columns
    of ``docs`` that have them already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, folds, held_out))

    def score(batches):
        for batch in small_batches(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.score(batch.column("text")))], [*batch.schema.names, names[0]])

    docs = docs.drop(*names)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{kinds}, `{names[0]}` double").withColumn(names[1], fold("doc_id", folds) == held_out)
