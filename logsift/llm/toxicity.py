"""Score texts for toxicity with a small convolutional network over hashed words.

A word's vector is the sum of one for the word and one for its first four bytes, which inflected
forms share. Filters of several widths slide over word embeddings; the strongest answer of each
filter anywhere in a text feeds a logistic output. The network is trained
in numpy on a bounded sample of labelled documents, and the border between the
classes is set for each language that function words tell apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logsift.llm.labelled import fold, labelled_texts
from logsift.llm.words import ALPHANUMERIC, hash_word, hash_words, mix, small_batches, text_bytes

HASH_BITS = 17
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Labelled documents of each class that are learnt from.
PER_CLASS = 3000
STEPS, BATCH = 400, 128
#: The rate of plain gradient steps for embeddings; small, so that single documents aren't learnt by heart.
EMBEDDING_RATE = 0.5
#: Documents of either class that a word's log-odds start with, so that words of a few copied texts stay near 0.
RARE = 30
SLICE_BYTES = 3 << 20

#: Frequent function words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was on with as be this by are from at or an".split(),
    "de": "der die und das den von zu mit ist nicht ein eine auf dem des sich für im auch".split(),
    "fr": "le les et des du une est que dans qui pour pas sur au par avec ce il elle ne".split(),
    "es": "el los y las del una por con para su se lo como más pero sus al es".split(),
}


def language_codes() -> np.ndarray:
    """The language number of each function word by the first 16 bits of its hash; 0 for other words."""
    codes = np.zeros(1 << 16, np.uint8)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        for word in words:
            codes[hash_word(word, ALPHANUMERIC) >> 48] = number
    return codes


def padded(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two embedding numbers for each word with a gap of zeros behind each text, where each text starts, and its language."""
    words, starts, begin, end = hash_words(texts, ALPHANUMERIC, spans=True)
    code = np.append(ALPHANUMERIC[text_bytes(texts)[0]], np.zeros(3, np.uint64))
    stem = sum(np.where(begin + k < end, code[begin + k], np.uint64(0)) * np.uint64(2 * k + 1) for k in range(4))
    gap = max(WIDTHS) - 1
    number = len(starts) - 1
    doc = np.repeat(np.arange(number), np.diff(starts))
    ids = np.zeros((len(words) + gap * number, 2), np.int32)
    for column, hashed in enumerate((words, mix(stem))):
        ids[np.arange(len(words)) + doc * gap, column] = (hashed >> np.uint64(64 - HASH_BITS)).astype(np.int32) | 1
    seen = np.bincount(doc * (len(FUNCTION_WORDS) + 1) + codes[(words >> np.uint64(48)).astype(np.int64)], minlength=number * (len(FUNCTION_WORDS) + 1))
    seen = seen.reshape(number, len(FUNCTION_WORDS) + 1)[:, 1:]
    language = np.where(seen.max(axis=1, initial=0) > 0, seen.argmax(axis=1) + 1, 0) if number else np.zeros(0, np.int64)
    return ids, starts + gap * np.arange(number + 1), language


class ToxicityNetwork:
    """Embeddings, filters by width, and the output layer."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self.codes = language_codes()
        ids, starts, language = padded(texts, self.codes)
        labels = labels.astype(np.float32)
        draw = np.random.default_rng(5)
        self.embeddings = draw.normal(0, 0.1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
        # The first dimension starts as the log-odds of a word between the classes, 0 for an unseen one.
        doc = np.repeat(np.arange(len(labels)), np.diff(starts))
        pairs = np.unique((doc.astype(np.int64) << HASH_BITS)[:, None] | ids)
        found = [np.bincount(pairs[labels[pairs >> HASH_BITS] == y] & ((1 << HASH_BITS) - 1), minlength=1 << HASH_BITS) for y in (0, 1)]
        size = [max((labels == y).sum(), 1) for y in (0, 1)]
        odds = [np.log(found[y] / size[y] + RARE / max(len(labels), 1)) for y in (0, 1)]
        self.embeddings[:, 0] = odds[1] - odds[0]
        self.embeddings[0] = 0
        self.filters = {w: draw.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:
            self.filters[w][:, 0, : FILTERS // 2] += 1 / w
        self.bias = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
        self.output = np.tile(np.repeat([0.3, 0.01], FILTERS // 2), len(WIDTHS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.borders = np.zeros(len(FUNCTION_WORDS) + 1)
        if len(set(labels.tolist())) == 2:
            first = self.logits(ids, starts)
            self.offset[0] = -(first[labels == 1].mean() + first[labels == 0].mean()) / 2
            self.fit(ids, starts, labels, draw)
            self.calibrate(self.logits(ids, starts), labels, language)

    def answers(self, ids: np.ndarray, starts: np.ndarray, w: int, tables: list[np.ndarray]) -> np.ndarray:
        """Each filter's answer where a window may start; elsewhere (in the gaps) minus infinity."""
        word, stem = ids.T
        seen = tables[0][word] + tables[0][stem]
        for k in range(1, w):
            seen[:-k] += tables[k][word[k:]] + tables[k][stem[k:]]
        lengths = np.diff(starts)
        gap = max(WIDTHS) - 1
        seen[starts[1:] - 1] = -np.inf
        for back in range(2, gap + 1):  # a text without words keeps its first zero as a window
            seen[(starts[1:] - back)[lengths > gap]] = -np.inf
        return seen

    def tables(self, w: int) -> list[np.ndarray]:
        """What each embedding adds to each filter at each of the filter's places."""
        return [self.embeddings @ self.filters[w][k] for k in range(w)]

    def logits(self, ids: np.ndarray, starts: np.ndarray, tables: dict | None = None) -> np.ndarray:
        if len(starts) < 2:
            return np.zeros(0)
        if len(starts) > 501:  # in parts, so that the answers of a large sample never lie in memory together
            tables = tables or {w: self.tables(w) for w in WIDTHS}
            cuts = [starts[at : at + 501] for at in range(0, len(starts) - 1, 500)]
            return np.concatenate([self.logits(ids[c[0] : c[-1]], c - c[0], tables) for c in cuts])
        pooled = [np.maximum.reduceat(self.answers(ids, starts, w, tables[w] if tables else self.tables(w)), starts[:-1]) + self.bias[w] for w in WIDTHS]
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.offset[0]

    def fit(self, ids: np.ndarray, starts: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        """Gradient steps with Adam; through the maximum, only the strongest window of each filter learns."""
        dense = [self.output, self.offset, *self.filters.values(), *self.bias.values()]
        means, squares, step = [np.zeros_like(p) for p in dense], [np.zeros_like(p) for p in dense], 0
        while step < STEPS:
            order = draw.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                some = order[at : at + BATCH]
                part = np.concatenate([ids[starts[d] : starts[d + 1]] for d in some])
                begin = np.concatenate([[0], np.cumsum(starts[some + 1] - starts[some])])
                owner = np.repeat(np.arange(len(some)), np.diff(begin))
                pooled, places = [], []
                for w in WIDTHS:
                    vectors = self.embeddings[part].sum(axis=1)
                    seen = vectors @ self.filters[w][0]
                    for k in range(1, w):
                        seen[:-k] += vectors[k:] @ self.filters[w][k]
                    seen[begin[1:] - 1] = -np.inf
                    seen[(begin[1:] - 2)[np.diff(begin) > 2]] = -np.inf
                    top = np.maximum.reduceat(seen, begin[:-1])
                    row, column = np.nonzero(seen == top[owner])
                    place = np.zeros(top.shape, np.int64)
                    place[owner[row], column] = row
                    pooled.append(top + self.bias[w])
                    places.append(place)
                hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
                wrong = (1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset[0], -30, 30))) - labels[some]) / len(some)
                back = wrong[:, None] * self.output * (hidden > 0)
                slopes = [hidden.T @ wrong + 1e-4 * self.output, np.array([wrong.sum()], np.float32)]
                filter_slopes = []
                for number, w in enumerate(WIDTHS):
                    mine = back[:, number * FILTERS : (number + 1) * FILTERS]
                    slope = np.empty_like(self.filters[w])
                    for k in range(w):
                        word = part[places[number] + k]
                        slope[k] = np.einsum("df,dfe->ef", mine, self.embeddings[word].sum(axis=2))
                        np.add.at(self.embeddings, word, -EMBEDDING_RATE * (mine[:, :, None] * self.filters[w][k].T)[:, :, None])
                    filter_slopes.append(slope)
                self.embeddings[0] = 0
                slopes += filter_slopes + [back[:, n * FILTERS : (n + 1) * FILTERS].sum(axis=0) for n in range(len(WIDTHS))]
                step += 1
                for p, slope, mean, square in zip(dense, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, language: np.ndarray) -> None:
        """The border with the fewest errors for each language; the common one where a class has under 20 documents."""

        def border(rows: np.ndarray) -> float:
            order = np.argsort(logits[rows])
            value, label = logits[rows][order], labels[rows][order]
            errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum(1 - label[::-1])[::-1], [0]])
            best = np.flatnonzero(errors == errors.min())
            cut = int(best[len(best) // 2])
            return float((value[max(cut - 1, 0)] + value[min(cut, len(value) - 1)]) / 2)

        self.borders[:] = border(np.arange(len(labels)))
        for code in range(len(self.borders)):
            rows = np.flatnonzero(language == code)
            if min((labels[rows] == y).sum() for y in (0, 1)) >= 20:
                self.borders[code] = border(rows)

    def score(self, texts: pa.Array, tables: dict) -> np.ndarray:
        ids, starts, language = padded(texts, self.codes)
        return 1 / (1 + np.exp(-np.clip(self.logits(ids, starts, tables) - self.borders[language], -30, 30)))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, names: tuple[str, str] = ("score", "held_out")
) -> DataFrame:
    """Every row of ``docs`` with ``score``, from 0 to 1, and ``held_out``; 0.5 is the border between the classes.

    Only the text decides; null and empty texts are scored as texts without words. Labels of the
    held-out fold are not learnt from. Without labels of both classes the scores mean nothing.
    ``names`` gives the new columns other names; columns of ``docs`` that have them already are replaced.
    """
    sample = labelled_texts(docs, labels, "toxic", PER_CLASS, folds, held_out).toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(ToxicityNetwork(sample["text"], sample["label"].to_numpy()))

    def score(batches):
        tables = {w: sent.value.tables(w) for w in WIDTHS}
        for batch in small_batches(batches, "text", SLICE_BYTES):
            found = sent.value.score(batch.column("text"), tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, names[0]])

    docs = docs.drop(*names)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{kinds}, `{names[0]}` double").withColumn(names[1], fold("doc_id", folds) == held_out)
