"""Ids of short byte strings that come again and again, encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wareloom.llm.words import ranges

#: Strings remembered before starting afresh, which bounds a worker's memory.
LIMIT = 1_000_000
#: Strings encoded by one call.
BLOCK = 20_000


class Remembered:
    """Looks up the ids of byte strings and calls ``encode`` for new ones."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], dtype: np.dtype):
        self.call, self.dtype = encode, dtype
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, self.dtype)
        self.end = np.zeros(1, np.int64)

    def _numbers(self, strings: list[bytes]) -> np.ndarray:
        new = [s for s in strings if s not in self.number]
        if self.number and len(self.number) + len(new) > LIMIT:
            self._forget()
            new = strings
        for at in range(0, len(new), BLOCK):
            some = new[at : at + BLOCK]
            found = self.call(some)
            ends = self.end[-1] + np.cumsum([len(x) for x in found])
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), self.dtype)])
            self.ids[self.end[-1] : ends[-1]] = [i for x in found for i in x]
            n = len(self.number)
            self.number.update((s, n + i) for i, s in enumerate(some))
            self.end = np.concatenate([self.end, ends])
        return np.fromiter((self.number[s] for s in strings), np.int64, len(strings))

    def encode(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``data[edges[i]:edges[i + 1]]`` end to end, and how many
        each string has."""
        if len(edges) < 2:
            return np.zeros(0, self.dtype), np.zeros(0, np.int64)
        buffers = [None, pa.py_buffer(np.ascontiguousarray(edges, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        number = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        start, end = self.end[number], self.end[number + 1]
        return self.ids[ranges(start, end)], end - start
