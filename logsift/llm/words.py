"""Hash the words of whole columns of texts at once, without a Python object per word.

An Arrow string column already holds its texts as one run of UTF-8 bytes, so
words are found and hashed with numpy over that run. A word's hash is a
polynomial over its bytes, read from running sums, and then mixed; two
different words get the same 64-bit hash with a chance of about 2**-64. Some patterned
words of a thousand letters and more always agree modulo a power of two, so a second polynomial modulo a prime goes in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_codes(word_bytes: list[int]) -> np.ndarray:
    """A random nonzero code for each byte that belongs to words, A-Z as a-z; 0 for separators."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    keep = np.zeros(256, bool)
    keep[word_bytes] = True
    return np.where(keep, codes, np.uint64(0))


#: Words between white space: every byte but the space and 0x09 to 0x0D.
SPACED = byte_codes([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])
#: Words of ASCII letters and digits and of everything outside ASCII.
ALPHANUMERIC = byte_codes([b for b in range(256) if b >= 0x80 or chr(b).isalnum()])

PRIME = np.uint64((1 << 31) - 1)
_PRIME_BASE = 0x2545F491

_powers: dict[int, tuple[np.ndarray, ...]] = {}


def _prime_powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, twice as many with each step."""
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(PRIME))) % PRIME])
    return found[:size]


def _power_tables(size: int) -> tuple[np.ndarray, ...]:
    """Powers of both bases and of their inverses; kept for the usual block size only."""
    if size not in _powers:
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        made = np.multiply.accumulate(up), np.multiply.accumulate(down)
        made += _prime_powers(_PRIME_BASE, size), _prime_powers(pow(_PRIME_BASE, -1, int(PRIME)), size)
        if size > BLOCK_BYTES:
            return made
        _powers[size] = made
    return _powers[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def _modulo_prime(values: np.ndarray) -> np.ndarray:
    """``values % PRIME``, which numpy computes several times slower than this."""
    return values - values // PRIME * PRIME


def _word_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum over each word's bytes, from where each word starts. Separators are 0, so a word's sum runs to the next word."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first], append=sums[-1:])


def hash_words(
    column: pa.Array | pa.ChunkedArray, codes: np.ndarray = SPACED, spans: bool = False
) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the index of each text's first word (one more entry than texts).

    With ``spans``, the byte positions of each word's start and end (in
    :func:`text_bytes`) follow.
    """
    raw, starts = text_bytes(column)
    hashes, begins, ends = [], [], []
    at = 0
    while at < len(raw):
        size = BLOCK_BYTES
        while True:  # cut where no word is cut: behind a separator or where a text starts
            end = min(at + size, len(raw))
            code = codes.take(raw[at:end], mode="clip")
            inside = np.zeros(len(code) + 2, bool)
            np.not_equal(code, 0, out=inside[1:-1])
            if end == len(raw):
                break
            text = starts[np.searchsorted(starts, end, "right") - 1]
            cut = max(end - int(np.argmin(inside[-2::-1])), int(text))  # inside[0] is always a gap
            if cut > at:
                code, inside, end = code[: cut - at], inside[: cut - at + 2], cut
                inside[-1] = False
                break
            size *= 2
        first = inside[1:-1] & ~inside[:-2]
        edges = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        first[edges] = inside[1:-1][edges]
        first = np.flatnonzero(first)
        begins.append(first + at)
        if spans:
            last = inside[1:-1] & ~inside[2:]
            edges = edges[edges > 0] - 1
            last[edges] = inside[1:-1][edges]
            ends.append(np.flatnonzero(last) + 1 + at)
        up, down, prime_up, prime_down = _power_tables(size)
        found = _word_sums(code * up[: len(code)], first) * down[first]
        code >>= np.uint64(33)
        code *= prime_up[: len(code)]
        code = (code & PRIME) + (code >> np.uint64(31))  # the same modulo the prime, as that is 2**31 - 1
        second = _modulo_prime(_modulo_prime(_word_sums(code, first)) * prime_down[first])
        hashes.append(mix(found ^ second * np.uint64(_BASE)))
        at = end
    begin = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    out = (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(begin, starts))
    return (*out, begin, np.concatenate(ends) if ends else np.zeros(0, np.int64)) if spans else out


def hash_word(word: str, codes: np.ndarray = SPACED) -> int:
    """The hash that :func:`hash_words` gives this word."""
    return int(hash_words(pa.array([word]), codes)[0][0])


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, so that numpy's working arrays stay small."""
    for batch in batches:
        _, starts = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64))
    return mix(total)
