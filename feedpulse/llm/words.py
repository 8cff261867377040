"""Hashed words of whole Arrow text columns, in numpy and without a Python loop per word.

Texts are read as UTF-8 bytes. A word is a longest run of bytes that are no separator;
A to Z count as a to z. Its 64-bit hash is a polynomial over its bytes, so the hashes of
all words come from one running sum. Null texts have no words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def run(base):
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(inverse)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the row bounds in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hashed_words(texts: pa.Array, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row where its words begin and end."""
    found, rows, _, _ = located_words(texts, separators)
    return found, rows


def located_words(texts: pa.Array, separators: bytes = BLANKS) -> tuple[np.ndarray, ...]:
    """As ``hashed_words``, with the first and last-plus-one byte of each word in the column."""
    data, rows = text_bytes(texts)
    solid_byte = np.ones(256, bool)
    solid_byte[list(separators)] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    found, starts_at, ends_at, low = [], [], [], 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        while high < len(data) and not edge[high] and solid_byte[data[high - 1]]:
            ahead = data[high : high + PIECE]
            gap = np.flatnonzero(~solid_byte[ahead] | edge[high : high + len(ahead)])
            high = high + int(gap[0]) if len(gap) else min(high + PIECE, len(data))
            if len(gap):
                break
        piece = data[low:high]
        solid = solid_byte[piece]
        broken = ~(solid[1:] & solid[:-1]) | edge[low + 1 : high]
        first, last = solid.copy(), solid.copy()
        first[1:] &= broken
        last[:-1] &= broken
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(-(-len(piece) // PIECE) * PIECE)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_byte_values()[piece] * power[: len(piece)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        starts_at.append(starts + low)
        ends_at.append(ends + low)
        low = high
    if not found:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64), none, none
    starts = np.concatenate(starts_at)
    return np.concatenate(found), np.searchsorted(starts, rows), starts, np.concatenate(ends_at)


def shingle_runs(
    texts: pa.Array, size: int, separators: bytes = BLANKS
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's bounds among them.

    A row with fewer words has one run, the whole sequence.
    """
    return word_runs(*hashed_words(texts, separators), size)


def word_runs(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingle_runs``, from the hashed words of each row."""
    counts = np.diff(rows)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = length.astype(np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    short = length.min(initial=size) < size
    for at in range(size):
        word = padded[first + at] * factors[at]
        total += np.where(at < length, word, np.uint64(0)) if short else word
    return mix(total), bounds


def shingle_sets(texts: pa.Array, size: int, separators: bytes = BLANKS):
    """Yield each row's sorted distinct shingle hashes (empty for a text without words)."""
    runs, bounds = shingle_runs(texts, size, separators)
    for low, high in zip(bounds[:-1], bounds[1:]):
        found = runs[low:high]
        found.sort()
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found
