"""Vectorised word splitting and hashing over whole Arrow text columns.

The functions work on the raw UTF-8 bytes of many texts at once, so no Python
code runs per word. A word is a longest run of bytes other than space, tab,
newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WINDOW = 1 << 20
LONG_WORD = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a column: byte positions, and for text i its words lie in
    ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def row_slices(column: pa.Array, most_rows: int = 1 << 11, most_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """The column in slices of so many rows and about so many bytes; a longer text is one by itself."""
    offsets, row = text_bytes(column)[1], 0
    while row < len(column):
        upto = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        upto = min(max(upto, row + 1), row + most_rows, len(column))
        yield column.slice(row, upto - row)
        row = upto


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts laid end to end, and the n + 1 offsets of the texts.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find every word of every text; no word spans two texts."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: list[np.ndarray] = []


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands.

    The hash is a polynomial over the bytes, read off running sums; words beyond
    64 KiB get a digest instead.
    """
    if not _powers:
        steps = np.full(WINDOW + LONG_WORD, BASE, np.uint64)
        steps[0] = 1
        _powers.append(np.cumprod(steps, dtype=np.uint64))
        steps[1:] = BASE_INVERSE
        _powers.append(np.cumprod(steps, dtype=np.uint64))
    power, inverse = _powers
    length = words.end - words.start
    out = np.empty(len(length), np.uint64)
    for low in range(0, len(data), WINDOW):
        a, b = np.searchsorted(words.start, (low, low + WINDOW))
        if a == b:
            continue
        part = data[low:low + WINDOW + LONG_WORD]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        s = words.start[a:b] - low
        e = np.minimum(words.end[a:b] - low, len(part))
        out[a:b] = (sums[e] - sums[s]) * inverse[s]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[words.start[i]:words.end[i]].tobytes(), digest_size=8)
        out[i] = int.from_bytes(digest.digest(), "little")
    return mix(out ^ length.astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the offsets of each text's runs.

    A text with fewer words has one run of all its words; one without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], runs)
    last = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = mix(out + np.where(at + k < last, padded[at + k], np.uint64(k)))
    return out, offsets
