"""Hashed words and word shingles of whole texts, computed per Arrow batch with numpy.

A word is a maximal run of bytes other than ASCII white space (``\\x20``, ``\\x09``-``\\x0D``);
``A``-``Z`` count as ``a``-``z``. Words and shingles are 64-bit hashes, so two different
shingles of a corpus are taken for one with a chance of about 1 in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20          # bytes hashed at a time; a longer text is one slice of its own
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = 0x9E3779B97F4A7C15   # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_BYTES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row starts and end, bytes) for runs of rows of about SLICE bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + SLICE, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, ends[row:stop + 1] - ends[row], raw[ends[row]:ends[stop]]
        row = stop


def word_starts(starts: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a slice begins, and for each row the index of its first word.

    The second array has one more entry, the number of words. Words never reach over rows.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = ~_SPACES[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(raw)]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    return at, np.searchsorted(at, starts)


def hash_words(starts: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and for each row the index of its first word."""
    at, firsts = word_starts(starts, raw)
    if not len(at):
        return np.zeros(0, np.uint64), firsts
    up, down = _power_table(len(raw))
    sums = np.add.reduceat(_BYTES[raw] * up[:len(raw)], at)
    return mix(sums * down[at]), firsts


def hash_stems(at: np.ndarray, raw: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of the words at ``at``; 0 for words that are shorter."""
    stems, whole = np.full(len(at), size, np.uint64), np.ones(len(at), bool)
    padded = np.concatenate((raw, np.full(size, 0x20, np.uint8)))
    for k in range(size):
        byte = padded[at + k]
        whole &= ~_SPACES[byte]
        stems = stems * np.uint64(_STEP) + _BYTES[byte]
    return np.where(whole, mix(stems), np.uint64(0))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words starting at each word, shorter ones left out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += words[k:k + n]
    return mix(total)


def row_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in text order and with repeats.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle; one
    without words (or null) has none.
    """
    for _, starts, raw in text_slices(texts):
        words, firsts = hash_words(starts, raw)
        full = shingle_hashes(words, size)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= size:
                yield full[a:b - size + 1]
            elif b > a:
                yield shingle_hashes(words[a:b], b - a)
            else:
                yield full[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of a short array (much faster here than ``np.unique``)."""
    values = np.sort(values)
    if len(values) > 1:
        values = values[np.concatenate(([True], values[1:] != values[:-1]))]
    return values
