"""Words of UTF-8 texts as arrays of 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, which is how ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words in order; ``lower`` folds A-Z only.  A null text has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent windows from the hashes of both."""
    return mixed(left * _ODD + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, by start.

    A window's hash comes from those of its first and last halves, which may
    overlap; equal word sequences get equal hashes.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return words
    half = (length + 1) // 2
    part = window_hashes(words, half)
    shift = length - half
    return joined(part[: len(words) - length + 1], part[shift:])


def batch_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Rows of a batch one at a time, so that long texts don't all become
    Python strings at once."""
    columns = [batch.column(name) for name in names]
    for i in range(batch.num_rows):
        yield tuple(column[i].as_py() for column in columns)
