"""Ids of words, worked out once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words that a worker process remembers; beyond that it forgets them and starts anew.
REMEMBERED = 800_000


class WordIds:
    """Remembers what ``encode`` gives for a word, by the word's hash.

    ``encode`` takes a byte array with the starts and ends of words and returns all their ids
    in a row and the number of ids of each word.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.words, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return place, self.words[place] == hashes

    def look_up(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many there are before each word and after the last."""
        distinct, some, code = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~self._places(distinct)[1])
        if len(new):
            ids, sizes = self.encode(data, start[some[new]], end[some[new]])
            first = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32, copy=False)])
            at = np.searchsorted(self.words, distinct[new])
            self.words, self.first, self.size = (np.insert(*c) for c in ((self.words, at, distinct[new]), (self.first, at, first), (self.size, at, sizes)))
        place = self._places(distinct)[0][code]
        size, total = self.size[place], np.zeros(len(place) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        return self.ids[np.repeat(self.first[place] - total[:-1], size) + np.arange(total[-1])], total
