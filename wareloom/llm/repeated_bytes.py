"""Removing passages that an earlier document has, by merging sorted suffixes.

Every byte string of a given length that starts in a document with a smaller
key marks the bytes it covers.  The corpus is dealt into blocks.  A block sorts
the suffixes at its anchors (see :mod:`wareloom.llm.anchors`) and sends them as
front-coded runs: each suffix without the prefix it shares with the one before.
A shard merges the runs of all blocks with a loser tree that knows how long a
prefix each pair shares and never compares it again.  Suffixes with the same
gram come out side by side, and with them the smallest key of each window.
Around a gram that very many places have, the windows are sent one by one and
spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wareloom.llm.anchors import ODD, Anchors, Answers, Told, choose, deal, in_blocks, mix, pack, through_shards, unpack
from wareloom.llm.hashing import xxh64
from wareloom.llm.words import joined, ranges

#: Bytes hashed together, to keep temporary arrays small.
CHUNK = 2 << 20
#: Places of one gram whose suffixes are compared together.
MOST_PLACES = 50_000
#: Suffixes of one gram whose windows are held at once.
GROUP = 1000


class Block:
    """The texts of a block with the anchors of all their windows."""

    def __init__(self, texts: pa.Array, ids: np.ndarray, length: int, gram: int):
        self.length, self.gram, self.ids = length, gram, ids
        self.data, self.text = joined(texts)
        n = len(self.data)
        # a window may not reach the line feed after its text
        valid = np.zeros(n + 1, np.int8)
        full = np.diff(self.text) - 1 >= length
        valid[self.text[:-1][full]] = 1
        valid[self.text[1:][full] - length] -= 1
        valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
        padded = np.concatenate([self.data, np.zeros(gram + 8, np.uint8)])
        parts = []
        edges = self._edges()
        for at, end in zip(edges[:-1], edges[1:]):
            # windows that begin in this chunk, with what they reach into
            reach = min(n, end + length) - at
            wide = np.ndarray((reach + gram,), "<u8", padded, offset=at, strides=(1,)).copy()
            wide = mix(wide)
            grams = sum(wide[k : k + reach] * ODD[k // 8 % 3] * np.uint64(k + 1) for k in range(0, gram, 8))
            some = choose(grams, gram, length, np.r_[valid[at:end], np.zeros(reach - (end - at), bool)])
            parts.append(Anchors(some.place + at, some.low + at, some.high + at, some.gram))
        join = lambda name: np.concatenate([np.zeros(0, np.int64), *[getattr(p, name) for p in parts]])
        grams = np.concatenate([np.zeros(0, np.uint64), *[p.gram for p in parts]])
        self.anchors = Anchors(join("place").astype(np.int64), join("low").astype(np.int64), join("high").astype(np.int64), grams)

    def _edges(self) -> list[int]:
        """Ends of chunks: where a text begins, or at even distances within a
        long one, so that texts are cut alike in whatever order they come."""
        edges = [0]
        for begin, end in zip(self.text[:-1].tolist(), self.text[1:].tolist()):
            if end - edges[-1] > CHUNK and begin > edges[-1]:
                edges.append(begin)
            while end - edges[-1] > CHUNK:
                edges.append(edges[-1] + CHUNK)
        return [*edges, len(self.data)]

    def owner(self, anchors: Anchors) -> np.ndarray:
        return np.searchsorted(self.text, anchors.place, side="right") - 1

    def hashes(self, begin: np.ndarray) -> np.ndarray:
        return xxh64(self.data, begin, begin + self.length)

    def suffixes(self, a: Anchors) -> tuple[np.ndarray, np.ndarray]:
        """One row per anchor: the bytes from it on as far as its windows reach,
        then those before it backwards, then how many there are of each."""
        right = a.high + self.length - a.place
        left = a.place - a.low
        width = 2 * self.length - self.gram + 2
        column = np.arange(width)
        size = right + left
        source = np.where(column < right[:, None], a.place[:, None] + column, a.place[:, None] - 1 - (column - right[:, None]))
        rows = self.data[np.clip(source, 0, len(self.data) - 1)]
        rows[column >= size[:, None]] = 0
        i = np.arange(len(rows))
        rows[i, size], rows[i, size + 1] = right, left + 1
        return rows, size + 2


def sorted_run(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the rows, the prefix each shares with the row before it in
    that order, and whether it is unlike that row."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    keys = wide.view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    ordered = rows[order]
    unlike = ordered[1:] != ordered[:-1]
    new = unlike.any(axis=1)
    shared = np.where(new, unlike.argmax(axis=1), rows.shape[1])
    return order, np.r_[0, shared][: len(rows)], np.r_[True, new][: len(rows)]


def runs_of(block: Block, told: Told, shards: int) -> Iterator[tuple[int, Anchors, np.ndarray, int, bytes]]:
    """For each shard: its number, the anchors that go there, which entry of the
    run each became, the number of entries, and the front-coded run."""
    for shard, anchors in deal(told, shards):
        rows, size = block.suffixes(anchors)
        order, shared, new = sorted_run(rows)
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        lowest = np.minimum.reduceat(block.ids[block.owner(anchors)][order], first)
        kept, shared = order[first], shared[first]
        column = np.arange(rows.shape[1])
        tails = rows[kept][(column >= shared[:, None]) & (column < size[kept][:, None])]
        head = np.concatenate([lowest.astype("<i8").view(np.uint8), shared.astype(np.uint8), size[kept].astype(np.uint8), tails])
        yield shard, anchors, entry, len(first), len(head).to_bytes(8, "little") + pack(head)


def read_run(n: int, data: bytes) -> Iterator[tuple[int, bytes, int]]:
    """(prefix shared with the one before, suffix, smallest key) in order."""
    head = unpack(data[8:], "u1", int.from_bytes(data[:8], "little"))
    lowest = head[: 8 * n].view("<i8").tolist()
    shared, size = head[8 * n : 9 * n], head[9 * n : 10 * n]
    ends = np.cumsum(size.astype(np.int64) - shared).tolist()
    tails, last, at = head[10 * n :].tobytes(), b"", 0
    for own, end, low in zip(shared.tolist(), ends, lowest):
        last = last[:own] + tails[at:end]
        at = end
        yield own, last, low


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """(prefix shared with the one before, run, suffix, key) over all runs in
    order, by a loser tree.

    Every waiting suffix knows the prefix it shares with the last one given
    out.  The one that shares more is smaller; only where two share equally
    much are the bytes after that prefix compared."""
    n = 1
    while n < len(runs):
        n *= 2
    ahead: list = [next(r, None) for r in runs] + [None] * (n - len(runs))
    shared = [0] * n
    loser = [0] * n

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` gives its suffix before run ``b``; the later one
        then knows the prefix it shares with the earlier."""
        x, y = ahead[a], ahead[b]
        if x is None or y is None:
            return y is None
        i, j = shared[a], shared[b]
        if i != j:
            return i > j
        s, t = x[1][i:], y[1][i:]
        if s == t:
            shared[b if a < b else a] = i + len(s)
            return a < b
        size = max(len(s), len(t))
        bits = (int.from_bytes(s.ljust(size, b"\0"), "big") ^ int.from_bytes(t.ljust(size, b"\0"), "big")).bit_length()
        common = i + min(size - (bits + 7) // 8, len(s), len(t))
        if s < t:
            shared[b] = common
            return True
        shared[a] = common
        return False

    best = list(range(n))
    while len(best) > 1:
        level = []
        for k in range(0, len(best), 2):
            a, b = best[k], best[k + 1]
            win, lose = (a, b) if beats(a, b) else (b, a)
            loser[(len(best) + k) // 2] = lose
            level.append(win)
        best = level
    top = best[0]
    while ahead[top] is not None:
        _, suffix, low = ahead[top]
        yield shared[top], top, suffix, low
        ahead[top] = following = next(runs[top], None)
        if following is not None:
            shared[top] = following[0]
        k = (top + n) // 2
        while k:
            other = loser[k]
            if beats(other, top):
                loser[k], top = top, other
            k //= 2


def answer(group: list[tuple[int, bytes, int]], length: int, out: list[list]) -> None:
    """Add to ``out[run]``, for each (run, suffix, key) of one gram, the
    smallest key that has all its windows, or one key for each window."""
    if all(s == group[0][1] for _, s, _ in group):
        low = min(g[2] for g in group)
        for run, _, _ in group:
            out[run].append((low,))
        return
    # equal windows have the gram at the same distance, so in a large group
    # the distances are taken in turn
    step = length if len(group) <= GROUP else 1
    found: list[tuple] = [()] * len(group)
    for far in range(max(s[-1] for _, s, _ in group) - 1, -1, -step):
        lowest: dict[bytes, int] = {}
        windows = []
        for _, s, low in group:
            right, left = s[-2], s[-1] - 1
            before = s[right : right + left]
            reach = range(min(left, far), max(length - right - 1, far - step), -1)
            own = [before[:i] + b"\0" + s[: length - i] + bytes((i,)) for i in reach]
            windows.append(own)
            for w in own:
                if lowest.get(w, low) >= low:
                    lowest[w] = low
        found = [keys + tuple([lowest[w] for w in own]) for keys, own in zip(found, windows)]
    for (run, _, _), keys in zip(group, found):
        out[run].append(keys)


def remove_repeated(
    docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Per row of ``docs``: (``id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256``, ``kept``), where ``kept`` is the text without the bytes
    covered by a ``length``-byte string that also starts in a document with a
    smaller integer key (NULL unless ``keep_text``; a character that lost some
    of its bytes is dropped from it, while the digest covers all kept bytes).

    Strings are judged on the input.  NULL and empty texts keep nothing and
    lose nothing.  Rows with equal keys count as one document, so they take
    nothing from each other; rows without a key are left out.
    """
    if not 16 <= length <= 120:
        raise ValueError("length must lie between 16 and 120")
    gram = length // 2 // 8 * 8
    rows, shards = in_blocks(docs.where(docs[key].isNotNull()), key, text)
    read = lambda table: Block(table.column("text").combine_chunks(), table.column("id").to_numpy().astype(np.int64), length, gram)

    def send(block: Block, anchors: Told, shards: int) -> Iterator[tuple[int, int, bytes]]:
        for shard, _, _, n, data in runs_of(block, anchors, shards):
            yield shard, n, data

    def solve(told: list[tuple[int, bytes]], alone: bool) -> list[tuple[int, bytes]]:
        # single windows match only as a whole, with the two sizes after them
        least = length + 2 if alone else gram
        out: list[list] = [[] for _ in told]
        group: list[tuple[int, bytes, int]] = []
        for shared, run, suffix, low in merge_runs([read_run(n, data) for n, data in told]):
            if group and shared < least:
                answer(group, length, out)
                group = []
            group.append((run, suffix, low))
        if group:
            answer(group, length, out)
        flat = [np.array([len(keys) for keys in found] + [x for keys in found for x in keys], "<i8") for found in out]
        return [(len(x), pack(x)) for x in flat]

    def apply(table: pa.Table, block: Block, anchors: Told, shards: int, answers: Answers) -> pa.Table:
        cover = np.zeros(len(block.data) + 1, np.int32)
        for shard, a, entry, n, _ in runs_of(block, anchors, shards):
            size, data = answers[shard]
            flat = unpack(data, "<i8", size)
            sizes, keys = flat[:n], flat[n:]
            own = block.ids[block.owner(a)]
            begin = np.r_[0, np.cumsum(sizes)][entry]
            one = sizes[entry] == 1
            whole = one & (keys[begin] < own)
            np.add.at(cover, a.low[whole], 1)
            np.add.at(cover, a.high[whole] + length, -1)
            some = np.flatnonzero(~one)
            windows = sizes[entry][some]
            hit = keys[ranges(begin[some], begin[some] + windows)] < np.repeat(own[some], windows)
            hit = ranges(a.low[some], a.high[some] + 1)[hit]
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        out: dict[str, list] = {"n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for a, b in zip(block.text[:-1].tolist(), (block.text[1:] - 1).tolist()):
            lost = gone[a:b]
            kept = block.data[a:b][~lost].tobytes()
            out["n_removed"].append(int(lost.sum()))
            out["n_spans"].append(int((lost[1:] & ~lost[:-1]).sum()) + int(lost[:1].sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept.decode(errors="ignore") if keep_text else None)
        out["kept"] = pa.array(out["kept"], pa.string())
        return pa.table({"id": block.ids, "n_bytes": np.diff(block.text) - 1, **out})

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    rows = rows.selectExpr("block", "cast(id as long) id", "text")
    return through_shards(rows, shards, read, False, MOST_PLACES, send, solve, apply, schema)
