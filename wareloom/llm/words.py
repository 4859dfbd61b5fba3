"""Words of many texts at once, as arrays of byte positions.

Arrow hands texts to Python as one buffer; finding words there with array
operations costs a few nanoseconds a byte and makes no Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled together, so that the arrays of positions stay small.
CHUNK_BYTES = 2 << 20

_BYTES = np.arange(256)
#: White space is the ASCII space and the control characters 9 to 13.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
LETTERS_DIGITS = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128)
)
#: Every byte with A-Z in lower case.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words from
    ``first[t]`` up to ``first[t + 1]``.  Texts lie one after another in
    ``data`` with a line feed after each; text ``t`` begins at ``text[t]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of ``batch`` with about ``limit`` bytes of text each; a
    longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def joined(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a line feed after each, and where each begins
    (with the end of all as last entry).  NULL counts as an empty text."""
    full = pc.binary_join_element_wise(
        pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    )
    _, offsets, data = full.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[full.offset : full.offset + len(full) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if len(full) else np.zeros(0, np.uint8)
    return (LOWER[raw] if lower else raw), at - at[0]


def find_words(texts: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of the bytes that ``kind`` marks, in every text."""
    data, text = joined(texts, lower)
    inside = kind[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edge = np.concatenate([[0], edge])
    # every text ends with a line feed, so each run is closed
    start, end = edge[::2], edge[1::2]
    return Words(data, start, end, np.searchsorted(start, text), text)


def single_spaced(words: Words) -> Words:
    """The same words with one space after each and nothing else between."""
    size = words.end - words.start + 1
    keep = np.zeros(len(words.data) + 1, np.int8)
    keep[words.start] = 1
    keep[words.end + 1] -= 1
    kept = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    data = words.data[kept]
    end = np.cumsum(size)
    data[end - 1] = 32
    start = end - size
    text = np.concatenate([start, end[-1:] if len(end) else [0]])[words.first]
    return Words(data, start, end - 1, words.first, text)


def ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after another."""
    size = end - start
    if not len(size):
        return np.zeros(0, np.int64)
    return np.arange(size.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
