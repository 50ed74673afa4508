"""Words and hashes of word windows, computed for a whole Arrow batch at once.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, which
is what ``bytes.split`` cuts at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers of the two polynomial window hashes (64-bit golden ratio and a prime).
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def raw(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], size: int = 3 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, as words take several times a text's room."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or end == len(texts):
            yield start, end
            start, held = end, 0


def split(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    """The words of each text, and how many there are."""
    words = [x.split() for x in texts]
    return words, np.fromiter(map(len, words), np.int64, len(words))


def hashes(words: list[list[bytes]], total: int) -> np.ndarray:
    """A 64-bit hash of each word of all texts in turn."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per element of consecutive groups of these sizes: its group, and its place there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def windows(hashed: np.ndarray, n: int, factor: np.uint64) -> np.ndarray:
    """A polynomial hash of the ``n`` elements that start at each place where so many are left."""
    out = np.zeros(max(len(hashed) - n + 1, 0), np.uint64)
    for i in range(n):
        out *= factor
        out += hashed[i : i + len(out)]
    return out ^ (out >> np.uint64(32))


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as binary values; ``ends`` are in elements."""
    offsets = np.concatenate([[0], ends]) * data.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def ends_of_runs(*keys: np.ndarray) -> np.ndarray:
    """The end of each run of rows that agree in all keys."""
    change = np.zeros(max(len(keys[0]) - 1, 0), bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(change) + 1, len(keys[0])) if len(keys[0]) else np.zeros(0, np.int64)
