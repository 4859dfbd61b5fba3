"""Fixed-length windows of sequences, gathered under content-chosen anchors.

Looking for windows that occur elsewhere would mean comparing every position
of a corpus.  Each window instead names one anchor in it: the place of the run
of ``gram`` elements with the smallest hash.  Equal windows choose the same
place, neighbouring windows mostly share one, so anchors are few, and whatever
repeats a window repeats its anchor's gram.

All anchors with one gram meet in one shard.  A gram that stands in more places
than a shard can hold is not used for that: the windows of its anchors are dealt
one by one, each by a hash of all its elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.words import ranges

#: Odd multipliers for hashing.
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


@dataclass
class Anchors:
    """Anchor ``i`` lies at ``place[i]`` and serves the windows that begin at
    ``low[i]`` to ``high[i]``; ``gram[i]`` is the hash of its gram."""

    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gram: np.ndarray

    def take(self, chosen: np.ndarray) -> Anchors:
        return Anchors(self.place[chosen], self.low[chosen], self.high[chosen], self.gram[chosen])

    def alone(self, hashes: Callable[[np.ndarray], np.ndarray]) -> Anchors:
        """An anchor for each single window, with the hash of the window that
        begins there in place of the gram's."""
        begin = ranges(self.low, self.high + 1)
        return Anchors(np.repeat(self.place, self.high - self.low + 1), begin, begin, hashes(begin))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned longs."""
    x = (x ^ (x >> np.uint64(32))) * ODD[3]
    return x ^ (x >> np.uint64(29))


def choose(grams: np.ndarray, gram: int, window: int, valid: np.ndarray) -> Anchors:
    """Anchors of all windows that ``valid`` marks by their first place.
    ``grams[i]`` hashes the gram that begins at ``i``."""
    n = len(grams)
    none = np.zeros(0, np.int64)
    if n < window - gram + 1 or not valid.any():
        return Anchors(none, none, none, none.astype(np.uint64))
    key = (mix(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if width > span:
        key = np.minimum(key[: len(key) - (width - span)], key[width - span :])
    begin = np.flatnonzero(valid[: len(key)])
    place = (key[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (begin[1:] != begin[:-1] + 1)])
    return Anchors(place[new], begin[new], begin[np.r_[new[1:], len(begin)] - 1], grams[place[new]])


def pack(array: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(array).tobytes(), codec="zstd", asbytes=True) if len(array) else b""


def unpack(data: bytes, dtype: str, size: int) -> np.ndarray:
    dtype = np.dtype(dtype)
    if not size:
        return np.zeros(0, dtype)
    return np.frombuffer(pa.decompress(data, size * dtype.itemsize, codec="zstd", asbytes=True), dtype)


#: Text whose anchors and windows are held together in one group of rows.
BLOCK_BYTES = 8 << 20
#: Text whose anchors meet in one shard, and how many shards there are at least.
SHARD_BYTES = 32 << 20
LEAST_SHARDS = 16


def in_blocks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """(``block``, ``id``, ``text``): rows dealt by their key into blocks of
    about ``BLOCK_BYTES``, and the number of shards to use with them.  NULL
    texts become empty."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id"), F.lit(total // BLOCK_BYTES + 1)).alias("block")
    return rows.select(block, "id", "text"), LEAST_SHARDS + total // SHARD_BYTES


PACKED = "block long, shard long, n long, data binary"


def packed(block: int, shard: int, n: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([shard]), pa.array([n]), pa.array([data], pa.binary())],
        ["block", "shard", "n", "data"],
    )


def by_shard(grams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its grams, in their order."""
    shard = (mix(grams) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(edges)).tolist():
        yield s, order[edges[s] : edges[s + 1]]


#: Anchors that are told together, and those of single windows.
Told = tuple[Anchors, Anchors]


def deal(told: Told, shards: int) -> Iterator[tuple[int, Anchors]]:
    """Each shard with its anchors; single windows have as many shards of
    their own, numbered from ``shards`` on."""
    for kind, anchors in enumerate(told):
        for shard, chosen in by_shard(anchors.gram >> np.uint64(1), shards):
            yield kind * shards + shard, anchors.take(chosen)


def repeated_grams(own: DataFrame, most: int) -> DataFrame:
    """For packed rows of each block's distinct grams, by shard, the packed
    grams of the same block and shard that more than one place holds.

    A gram is sent as 63 bits and one that says whether the block alone
    repeats it already, followed by the places it has there.  It comes back
    with a bit that says whether it has more than ``most`` places in all."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_pylist()
        sent = [unpack(d, "u1", 12 * n) for d, n in zip(table.column("data").to_pylist(), sizes)]
        every = np.concatenate([x[: 8 * n].view("<u8") for x, n in zip(sent, sizes)])
        places = np.concatenate([x[8 * n :].view("<u4") for x, n in zip(sent, sizes)])
        order = np.argsort(every >> np.uint64(1), kind="stable")
        bare = every[order] >> np.uint64(1)
        first = np.flatnonzero(np.r_[True, bare[1:] != bare[:-1]])
        count = np.diff(np.r_[first, len(bare)])
        again = np.bitwise_or.reduceat(every[order] & np.uint64(1), first) == 1
        hit = np.zeros(len(every), bool)
        hit[order] = np.repeat((count > 1) | again, count)
        many = np.add.reduceat(places[order], first, dtype=np.int64) > most
        every[order] = (bare << np.uint64(1)) | np.repeat(many, count).astype(np.uint64)
        out, at = [], 0
        for block, n in zip(table.column("block").to_pylist(), sizes):
            found = every[at : at + n][hit[at : at + n]]
            at += n
            out.append(packed(block, key[0].as_py(), len(found), pack(found)))
        return pa.Table.from_batches(out)

    return own.groupBy("shard").applyInArrow(run, PACKED)


def own_grams(block: int, grams: np.ndarray, owner: np.ndarray | None, shards: int) -> list[pa.RecordBatch]:
    """Packed rows for :func:`repeated_grams`.  A repeat inside the block
    counts when it has another ``owner``, or always without owners."""
    order = np.lexsort([owner, grams]) if owner is not None else np.argsort(grams, kind="stable")
    g = grams[order] >> np.uint64(1)
    first = np.flatnonzero(np.r_[True, g[1:] != g[:-1]]) if len(g) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(g)] - 1 if len(g) else first
    again = last > first if owner is None else owner[order][first] != owner[order][last]
    coded = (g[first] << np.uint64(1)) | again.astype(np.uint64)
    places = (last - first + 1).astype("<u4")
    sent = lambda i: pack(np.concatenate([coded[i].view(np.uint8), places[i].view(np.uint8)]))
    return [packed(block, s, len(i), sent(i)) for s, i in by_shard(g[first], shards)]


def is_repeated(grams: np.ndarray, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which grams are among those that :func:`repeated_grams` gave back, and
    which of them have too many places."""
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
    if not len(known):
        return np.zeros(len(grams), bool), np.zeros(len(grams), bool)
    bare = grams >> np.uint64(1)
    same = known[np.minimum(np.searchsorted(known, bare << np.uint64(1)), len(known) - 1)]
    again = same >> np.uint64(1) == bare
    return again, again & (same & np.uint64(1) == 1)


Answers = dict[int, tuple[int, bytes]]


def through_shards(
    rows: DataFrame,
    shards: int,
    read: Callable[[pa.Table], object],
    same_text: bool,
    most: int,
    send: Callable[[object, Told, int], Iterator[tuple[int, int, bytes]]],
    solve: Callable[[list[tuple[int, bytes]], bool], list[tuple[int, bytes]]],
    apply: Callable[[pa.Table, object, Told, int, Answers], pa.Table],
    schema: str,
) -> DataFrame:
    """Let the blocks of ``rows`` (see :func:`in_blocks`) compare their windows.

    ``read`` makes a block, with ``anchors``, ``owner(anchors)`` and
    ``hashes(begin)`` of whole windows, from its rows; their order in the block is open, so nothing that is sent may depend
    on it.  The blocks first find out which anchors have a gram that occurs
    elsewhere (in the same text too, if ``same_text``), and split those whose
    gram has more than ``most`` places into single windows.  ``send`` gives what
    a block tells each shard about them: (shard, number, data).  ``solve``
    answers everything told to one shard, in order, and is told whether these
    are single windows.  ``apply`` makes a block's result of its rows, its
    anchors with a repeated gram and the answers.

    The text is shuffled once; each of the three visits to it reads the same
    shuffle files."""
    empty = packed(0, 0, 0, b"").schema
    grouped = rows.groupBy("block")

    def repeated(block: object, grams: pa.Table) -> Told:
        found = [unpack(d, "<u8", n) for n, d in zip(grams.column("n").to_pylist(), grams.column("data").to_pylist())]
        again, many = is_repeated(block.anchors.gram, found)
        return block.anchors.take(again & ~many), block.anchors.take(many).alone(block.hashes)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = read(table)
        owner = None if same_text else block.owner(block.anchors)
        return pa.Table.from_batches(own_grams(key[0].as_py(), block.anchors.gram, owner, shards), empty)

    def tell(key: tuple, table: pa.Table, grams: pa.Table) -> pa.Table:
        if not table.num_rows:
            return empty.empty_table()
        block = read(table)
        told = [packed(key[0].as_py(), *x) for x in send(block, repeated(block, grams), shards)]
        return pa.Table.from_batches(told, empty)

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        told = list(zip(table.column("n").to_pylist(), table.column("data").to_pylist()))
        blocks, shard = table.column("block").to_pylist(), key[0].as_py()
        return pa.Table.from_batches([packed(b, shard, *x) for b, x in zip(blocks, solve(told, shard >= shards))], empty)

    def finish(key: tuple, table: pa.Table, sent: pa.Table) -> pa.Table:
        block = read(table)
        grams = sent.filter(pc.equal(sent.column("kind"), 0))
        back = sent.filter(pc.equal(sent.column("kind"), 1))
        answers = {s: (n, d) for s, n, d in zip(*(back.column(c).to_pylist() for c in ("shard", "n", "data")))}
        return apply(table, block, repeated(block, grams), shards, answers)

    grams = repeated_grams(grouped.applyInArrow(ask, PACKED), most)
    told = grouped.cogroup(grams.groupBy("block")).applyInArrow(tell, PACKED)
    answers = told.groupBy("shard").applyInArrow(meet, PACKED)
    sent = grams.selectExpr("*", "0 kind").union(answers.selectExpr("*", "1 kind"))
    return grouped.cogroup(sent.groupBy("block")).applyInArrow(finish, schema)
