"""Encode texts with a word-end BPE vocabulary in a stream, and decode the ids again.

A merge list fixes how far behind a position later characters can still
change the tokens (:func:`sufficient_lookahead`). The encoder holds back that many characters
of a word and emits every token before them at once, so a word of any length
needs a buffer of constant size. The decoder feeds the tokens' bytes
through an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: Encoded strings between spaces that a worker remembers at least; it holds at most twice as many.
CACHE_ENTRIES = 500_000
DECODE_BLOCK = 1 << 16
#: White space by the Unicode property, which also ends words outside ASCII.
WHITE_SPACE = "\t\n\x0b\x0c\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many characters past a token's end settle that token for good.

    Two texts with a common start keep equal tokens up to some border. The
    border only moves left when a merge joins the last common token ``u`` to a
    token ``v`` behind the border, and then ``v`` began with the token that the
    last such merge had taken. Such merges follow each other in rank order, so
    the longest chain of them bounds the total movement.
    """
    start_of: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        start, moved = right, 0
        while start:
            moved = max(moved, reach.get(start, 0))
            start = start_of.get(start, "")
        reach[left] = max(reach.get(left, 0), moved + len(left))
        longest = max(longest, reach[left])
        start_of.setdefault(left + right, left)
    return longest + 1  # the last character of a word is another symbol than inside it


def unicode_differences() -> tuple[frozenset[str], dict[str, str]]:
    """How the vocabulary's own library, with its Unicode version, sees characters that are new in other versions.

    First those that are letters or numbers in the ``regex`` module only, then those that have a lower case in the library only.
    """
    from tokenizers import Regex, normalizers, pre_tokenizers

    # Python's version is the oldest of the three, so only characters without a category there can differ.
    new = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    letters = "".join(regex.findall(r"[\p{L}\p{N}]", new))
    split = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]"), "removed", invert=True)
    later = frozenset("".join(piece for piece, _ in split.pre_tokenize_str(letters)))
    return later, {c: low for c, low in zip(letters, normalizers.Lowercase().normalize_str(letters)) if c != low}


class Remembered(dict):
    """A dictionary that computes missing entries and keeps those used lately.

    When it has :data:`CACHE_ENTRIES` it starts afresh, and entries of the last
    full one move over as they are used.
    """

    def __init__(self, make):
        super().__init__()
        self.make, self.before = make, {}

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.before = dict(self)
            self.clear()
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder of one vocabulary file with ``</w>`` at word ends."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.letters = byte_letters()
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = self.exact_pieces = regex.compile(pattern)
        self.later, self.lower = unicode_differences()
        if self.later:
            for name in (r"\p{L}", r"\p{N}"):
                pattern = pattern.replace(name, f"[{name}--[{''.join(self.later)}]]")
            self.exact_pieces = regex.compile(pattern, regex.V1)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known = Remembered(self.encode_chunk)
        names = {**{i: t for t, i in self.vocab.items()}, **{i: t for t, i in self.special.items()}}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the pair of lowest rank, the leftmost first, until no pair is in the merge list."""
        rank = self.ranks.get
        none = len(self.ranks)
        order = [rank(p, none) for p in zip(symbols, symbols[1:])]
        while order and (best := min(order)) < none:
            at = order.index(best)
            joined = symbols[at] = symbols[at] + symbols.pop(at + 1)
            del order[at]
            if at:
                order[at - 1] = rank((symbols[at - 1], joined), none)
            if at < len(order):
                order[at] = rank((joined, symbols[at + 1]), none)
        return symbols

    def stream(self, letters: Iterable[str]) -> Iterator[str]:
        """Tokens of one word given letter by letter; each leaves as soon as later letters can't change it."""
        held: list[str] = []
        for letter in letters:
            held.append(letter)
            if len(held) > 4 * self.lookahead + 1:
                stable = len(held) - 1 - self.lookahead
                done = 0
                for token in self.merge(held[:-1]):
                    if done + len(token) > stable:
                        break
                    done += len(token)
                    yield token
                held = held[done:]
        if held:
            held[-1] += self.end
            yield from self.merge(held)

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a lower-case string without spaces."""
        vocab, letters, ids = self.vocab, self.letters, []
        usual = chunk.isascii() or self.later.isdisjoint(chunk)
        for piece in (self.pieces if usual else self.exact_pieces).findall(chunk):
            word = list(piece) if piece.isascii() and piece.isprintable() else [letters[b] for b in piece.encode()]
            if len(word) <= 4 * self.lookahead:
                word[-1] += self.end
                ids += [vocab[token] for token in self.merge(word)]
            else:
                ids += [vocab[token] for token in self.stream(word)]
        return tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. Names of special tokens in it become those tokens."""
        parts = self.marks.split(text) if "<|" in text else [text]
        ids: list[Iterable[int]] = []
        for part in parts:
            if part in self.special:
                ids.append((self.special[part],))
                continue
            if not part.isascii():
                # Lower-casing goes letter by letter: a sigma at a word's end stays a plain one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                for letter in self.lower.keys() & set(part):
                    part = part.replace(letter, self.lower[letter])
            for space in WHITE_SPACE:
                if space in part:
                    part = part.replace(space, " ")
            ids.extend(map(self.known.__getitem__, part.lower().split(" ")))
        return np.fromiter(chain.from_iterable(ids), np.uint32)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The tokens' names with spaces between, in pieces of bounded size."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_BLOCK):
            block = b" ".join(map(self.names.__getitem__, ids[at : at + DECODE_BLOCK].tolist()))
            yield machine.decode(b" " + block if at else block)
        yield machine.decode(b"", True)

    def decode_text(self, ids: np.ndarray) -> Iterator[str]:
        """The readable text: the bytes behind the tokens, a space after each word."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        for token in ids.tolist():
            name = self.names[token].decode()
            word_ends = name.endswith(self.end)
            raw = bytes(byte_of[c] for c in name.removesuffix(self.end) if c in byte_of)
            yield machine.decode(raw + b" " * word_ends)
        yield machine.decode(b"", True)


_loaded: dict[str, WordBpe] = {}


def loaded(definition: str) -> WordBpe:
    """One encoder per worker process and vocabulary, so its memory of words outlives a task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(definition)
    return _loaded[key]


def read_definition(path: str | None = None) -> str:
    """The vocabulary file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (an array). Null and empty texts have no tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches):
        bpe = loaded(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(t or "").astype(np.int32) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>")


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode every text and decode its ids: counts and digests, one row per document row.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. Null texts count as empty. With ``with_ids``, the ids follow as an array.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def digest(batches):
        bpe = loaded(sent.value)
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            encoded, ids_hash, text_hash = [], [], []
            for value in batch.column(1):
                ids = bpe.encode(value.as_py() or "")
                decoded = hashlib.sha256()
                for piece in bpe.decode(ids):
                    decoded.update(piece.encode())
                encoded.append(ids.astype(np.int32))
                ids_hash.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_hash.append(decoded.hexdigest())
            columns = [batch.column(0), pa.array(map(len, encoded), pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(encoded, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema + ", ids array<int>" * with_ids)
