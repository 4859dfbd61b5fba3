"""Removing word passages that occur more than once, by FM-indexes.

Windows of a given number of words are gathered by their anchors (see
:mod:`wareloom.llm.anchors`), so that all occurrences of one meet in a shard.
A shard indexes its passages: the Burrows-Wheeler transform of their words in
a wavelet matrix of packed bits, with counts that make a rank a few look-ups.
The passages are then streamed against the index.  Backward search extends a
match word by word for as long as it occurs twice, which gives the matching
statistics, and every match of at least a window's length is reported.
Around a gram that very many places have, windows are dealt one by one and
counted by digests of their words, so an index never grows with such a gram.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wareloom.llm.anchors import ODD, Anchors, Answers, Told, choose, deal, in_blocks, mix, pack, through_shards, unpack
from wareloom.llm.hashing import xxh64
from wareloom.llm.words import find_words, ranges, single_spaced

#: Words of a gram; a match of a window always repeats one.
GRAM = 8
#: Places of one gram whose passages are indexed together.
MOST_PLACES = 10_000


class Block:
    """The words of a block's texts with the anchors of all their windows."""

    def __init__(self, texts: pa.Array, length: int):
        self.words = words = single_spaced(find_words(texts))
        self.length = length
        n, gram = len(words.start), min(GRAM, length)
        if n < length:
            none = np.zeros(0, np.int64)
            self.anchors = Anchors(none, none, none, none.astype(np.uint64))
            return
        hashes = np.r_[mix(xxh64(words.data, words.start, words.end)), np.zeros(gram, np.uint64)]
        grams = sum(hashes[k : k + n] * ODD[k % 3] * np.uint64(2 * k + 1) for k in range(gram))
        last = np.repeat(words.first[1:], words.counts())
        self.anchors = choose(grams, gram, length, np.arange(n) + length <= last)

    def hashes(self, begin: np.ndarray) -> np.ndarray:
        return xxh64(self.words.data, self.words.start[begin], self.words.end[begin + self.length - 1])

    def passages(self, told: Told, shards: int) -> Iterator[tuple[int, Anchors, np.ndarray, pa.Array]]:
        """For each shard: its number, the anchors that go there, which passage of
        the sorted distinct ones holds the windows of each, and these."""
        for shard, a in deal(told, shards):
            start, end = self.words.start[a.low], self.words.end[a.high + self.length - 1]
            edges = np.r_[0, np.cumsum(end - start)]
            data = self.words.data[ranges(start, end)]
            coded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)]
            ).dictionary_encode()
            order = pc.array_sort_indices(coded.dictionary)
            place = np.empty(len(order), np.int64)
            place[order.to_numpy()] = np.arange(len(order))
            yield shard, a, place[coded.indices.to_numpy()], coded.dictionary.take(order)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by doubling the length that
    is told apart.  Every symbol that ends a passage must be unique."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.uint64)
    n, span = len(text), 1
    while True:
        ahead = np.zeros(n, np.uint64)
        ahead[: n - span] = rank[span:] + np.uint64(1)
        key = (rank << np.uint64(32)) | ahead
        order = np.argsort(key, kind="stable")
        new = np.r_[0, key[order][1:] != key[order][:-1]]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        if new.sum() == n - 1 or span >= n:
            return order
        span *= 2


class FMIndex:
    """Ranks over the Burrows-Wheeler transform of symbols below ``2**levels``."""

    def __init__(self, text: np.ndarray, order: np.ndarray):
        self.levels = max(1, int(text.max()).bit_length())
        column = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=1 << self.levels))]
        self.bits, self.ones, self.zeros, self.begin = [], [], [], None
        for level in range(self.levels - 1, -1, -1):
            bit = (column >> level & 1).astype(np.uint8)
            padded = np.zeros((len(bit) // 64 + 1) * 64, np.uint8)
            padded[: len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.bits.append(words)
            self.ones.append(np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)].astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        # where each symbol begins in the last order, which ranks count from
        symbols = np.arange(1 << self.levels)
        self.begin = self._descend(symbols, np.zeros(len(symbols), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for i, level in enumerate(range(self.levels - 1, -1, -1)):
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            below = self.bits[i][word] & ((np.uint64(1) << rest) - np.uint64(1))
            ones = self.ones[i][word] + np.bitwise_count(below)
            at = np.where(symbol >> level & 1 == 1, self.zeros[i] + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on as those from
        ``low`` up to ``high``."""
        shift = self.before[symbol] - self.begin[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift


def repeated_windows(passages: list[tuple[pa.Array, np.ndarray]], length: int) -> list[np.ndarray]:
    """For each list of passages with their numbers of occurrences, one flag
    for each window: whether it occurs more than once over all lists."""
    texts = pa.concat_arrays([p.cast(pa.large_string()) for p, _ in passages])
    words = single_spaced(find_words(texts))
    spaced = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.start), [None, pa.py_buffer(np.r_[words.start, len(words.data)]), pa.py_buffer(words.data)]
    )
    symbol = spaced.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    size = words.counts()
    count = len(size)
    # each passage is followed by an end; ends are told apart while sorting only
    ends = np.cumsum(size + 1) - 1
    text = np.zeros(len(symbol) + count, np.int64)
    inner = np.ones(len(text), bool)
    inner[ends] = False
    text[inner] = symbol + count
    text[ends] = np.arange(count)
    order = suffix_order(text)
    text[inner], text[ends] = symbol, 0
    index = FMIndex(text, order)
    weight = np.repeat(np.concatenate([w for _, w in passages]), size + 1)
    weight = np.r_[0, np.cumsum(weight[order])]

    first = np.r_[0, ends[:-1] + 1]
    windows = size - length + 1
    out = np.r_[0, np.cumsum(windows)]
    flags = np.zeros(out[-1] + 1, np.int32)
    who = np.arange(count)
    end = size - 1
    at = end.copy()
    low, high = np.zeros(count, np.int64), np.full(count, len(text))
    while len(who):
        a, b = index.extend(text[first[who] + at], low, high)
        good = weight[b] - weight[a] >= 2
        at = at - good
        stop = ~good | (at < 0)
        # the match from at + 1 up to end is as long as it gets
        long = np.flatnonzero(stop & (end - at >= length))
        np.add.at(flags, out[who[long]] + at[long] + 1, 1)
        np.add.at(flags, out[who[long]] + end[long] - length + 2, -1)
        # no window that is left holds the word at `at` and reaches `end`
        end = np.where(stop, np.minimum(end - 1, at + length - 1), end)
        low, high = np.where(stop, 0, a), np.where(stop, len(text), b)
        left = ~stop | ((at >= 0) & (end >= length - 1))
        at = np.where(stop, end, at)
        who, end, at, low, high = who[left], end[left], at[left], low[left], high[left]
    flags = np.cumsum(flags[:-1]) > 0
    edges = np.r_[0, np.cumsum([len(p) for p, _ in passages])]
    return [flags[out[a] : out[b]] for a, b in zip(edges[:-1], edges[1:])]


def digests_of(windows: pa.Array) -> np.ndarray:
    """A 128-bit BLAKE2 digest of each window."""
    joined = b"".join(hashlib.blake2b(w, digest_size=16).digest() for w in windows.to_pylist())
    return np.frombuffer(joined, np.uint8)


def repeated_digests(told: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each list of digests with their numbers of occurrences, one flag for
    each digest: whether it occurs more than once over all lists."""
    which = np.unique(np.concatenate([d.view("S16") for d, _ in told]), return_inverse=True)[1]
    again = np.bincount(which, np.concatenate([w for _, w in told])) > 1
    return np.split(again[which], np.cumsum([len(w) for _, w in told])[:-1])


def remove_repeated(
    docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Per row of ``docs``: (``id``, ``n_words``, ``n_removed``,
    ``kept_sha256``, ``kept``), where ``kept`` (NULL unless ``keep_text``) has
    the words, joined by single spaces, that no repeated window covers.

    A window is ``length`` consecutive words of one text; it is repeated when
    the same words also start anywhere else, in the same text too.  All
    occurrences go, the first included, and windows are judged on the input.
    NULL and empty texts have no words.  Repeated rows repeat each other; rows
    without a key are treated like any other."""
    rows, shards = in_blocks(docs, key, text)
    read = lambda table: Block(table.column("text").combine_chunks(), length)

    def send(block: Block, anchors: Told, shards: int) -> Iterator[tuple[int, int, bytes]]:
        for shard, _, place, passages in block.passages(anchors, shards):
            data = b"\n".join(passages.to_pylist()) if shard < shards else digests_of(passages).tobytes()
            head = np.bincount(place, minlength=len(passages)).astype("<i4").tobytes()
            yield shard, len(passages), len(data).to_bytes(8, "little") + pack(np.frombuffer(head + data, np.uint8))

    def solve(told: list[tuple[int, bytes]], alone: bool) -> list[tuple[int, bytes]]:
        passages = []
        for n, data in told:
            raw = unpack(data[8:], "u1", 4 * n + int.from_bytes(data[:8], "little"))
            texts = raw[4 * n :] if alone else pa.array(raw[4 * n :].tobytes().split(b"\n"), pa.large_binary())
            passages.append((texts, raw[: 4 * n].view("<i4").astype(np.int64)))
        flags = repeated_digests(passages) if alone else repeated_windows(passages, length)
        return [(len(x), pack(x.astype("u1"))) for x in flags]

    def apply(table: pa.Table, block: Block, anchors: Told, shards: int, answers: Answers) -> pa.Table:
        words = block.words
        cover = np.zeros(len(words.start) + 1, np.int32)
        for shard, a, place, passages in block.passages(anchors, shards):
            n, data = answers[shard]
            flags = unpack(data, "u1", n).astype(bool)
            windows = a.high - a.low + 1
            per_passage = np.zeros(len(passages), np.int64)
            per_passage[place] = windows
            begin = np.r_[0, np.cumsum(per_passage)][place]
            hit = ranges(a.low, a.high + 1)[flags[ranges(begin, begin + windows)]]
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        kept = words.data[np.repeat(~gone, words.end - words.start + 1)].tobytes()
        lost = np.r_[0, np.cumsum(gone)][words.first]
        edges = np.r_[0, np.cumsum(np.where(gone, 0, words.end - words.start + 1))][words.first].tolist()
        texts = [kept[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]
        return pa.table(
            {
                "id": table.column("id"),
                "n_words": words.counts(),
                "n_removed": np.diff(lost),
                "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                "kept": pa.array([t.decode() if keep_text else None for t in texts], pa.string()),
            }
        )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_removed long, kept_sha256 string, kept string"
    return through_shards(rows, shards, read, True, MOST_PLACES, send, solve, apply, schema)
