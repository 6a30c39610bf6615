"""Token ids of recurring text chunks, encoded once per Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans of ``flat`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]


def flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the length of each list."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths


class Lexicon(dict):
    """Chunk -> row of a ragged table of token ids.

    Texts repeat their words, so a tokenizer only sees most chunks once.
    ``encode`` turns a list of unseen chunks into all their ids and the number
    of ids of each.  Beyond ``limit`` chunks only those used most stay, which
    bounds the memory.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit, self.unseen = encode, limit, []
        self.starts, self.lengths, self.uses = (np.zeros(2 * limit, np.int64) for _ in range(3))
        self.flat, self.used = np.zeros(8 * limit, np.uint32), 0

    def __missing__(self, chunk) -> int:
        row = self[chunk] = len(self)
        self.unseen.append(chunk)
        return row

    def _shrink(self) -> None:
        n = len(self)
        uses = self.uses[:n]
        kept = np.flatnonzero(uses > max(1, np.partition(uses, n - self.limit // 2)[n - self.limit // 2]))
        chunks = list(self)
        self.clear()
        self.update(zip([chunks[i] for i in kept], range(len(kept))))
        flat = gathered(self.flat, self.starts[kept], self.lengths[kept])
        self.flat[: len(flat)], self.used = flat, len(flat)
        self.lengths[: len(kept)] = self.lengths[kept]
        self.starts[: len(kept)] = np.cumsum(self.lengths[: len(kept)]) - self.lengths[: len(kept)]
        self.uses[:] = 0

    def _add_unseen(self) -> None:
        ids, lengths = self.encode(self.unseen)
        n, first, total = len(self), len(self) - len(lengths), len(ids)
        while n > len(self.starts):
            self.starts, self.lengths, self.uses = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths, self.uses))
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.starts[first:n], self.lengths[first:n] = self.used + np.cumsum(lengths) - lengths, lengths
        self.flat[self.used : self.used + total] = ids
        self.used += total
        self.unseen = []

    def ids(self, chunks: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``chunks`` in order, and the number of ids of each."""
        if len(self) > self.limit:
            self._shrink()
        rows = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        if self.unseen:
            self._add_unseen()
        self.uses[: len(self)] += np.bincount(rows, minlength=len(self))
        lengths = self.lengths[rows]
        return gathered(self.flat, self.starts[rows], lengths), lengths
