"""SimHash near-duplicates through a Gray-order hierarchical index.

A document's fingerprint has a bit set when most of its word shingles' hashes
have it.  Fingerprints that differ in a few bits are linked.  Those that can
be that close agree in two of several bit blocks, so only fingerprints with
two equal blocks are brought together.  There they are sorted by their rank in
the Gray code, which puts similar ones side by side, and packed into a tree:
an upper node holds the bits that all below it share, a lower one only what it
adds.  A search walks down, adds up differing bits and drops a whole node once
there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.components import connected_components
from wareloom.llm.hashing import xxh64
from wareloom.llm.words import chunks, find_words, ranges, single_spaced
from wareloom.session import cut_lineage

BITS = 64
FAN_OUT = 8
#: Searches that go down the tree together, to bound the list of open nodes.
SEARCH_BLOCK = 1 << 15


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """The unsigned 64-bit fingerprint of each text; 0 without words."""
    words = single_spaced(find_words(texts, lower=True))
    n = len(words.start)
    counts = words.counts()
    result = np.zeros(len(counts), np.uint64)
    if not n:
        return result
    first = np.repeat(words.first[:-1], counts)
    last = np.repeat(words.first[1:] - 1, counts)
    i = np.arange(n)
    i = i[(i + shingle - 1 <= last) | (i == first)]  # a short text is one shingle
    hashes = xxh64(words.data, words.start[i], words.end[np.minimum(i + shingle - 1, last[i])])
    # four counters of 16 bits share a long, so no run may be longer than that
    begin = np.searchsorted(i, words.first)
    total = np.diff(begin)
    filled = np.flatnonzero(total)
    cuts = [np.arange(begin[t], begin[t + 1], 65535) for t in filled]
    owner = np.repeat(np.arange(len(filled)), [len(c) for c in cuts])
    cuts = np.concatenate(cuts)
    lanes = np.uint64(0x0001000100010001)
    out = np.zeros(len(filled), np.uint64)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, cuts)
        for lane in range(4):
            part = ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64)
            ones = np.bincount(owner, part, len(filled))
            out |= (2 * ones > total[filled]).astype(np.uint64) << np.uint64(bit + 16 * lane)
    result[filled] = out
    return result


def fingerprint(docs: DataFrame, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ``code``) per row of ``docs``: its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                codes = fingerprints_of(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(codes)], ["id", "code"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for by in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(by)
    return rank


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a[i]`` and ``b[i]`` in ``label``, where every item
    points to the smallest of its set."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def group_links(codes: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Links between codes of one group at most ``most`` bits apart, as few as
    keep the groups' components: (code, a smaller-placed code of its set), and how
    many pairs of codes were compared to the last bit.

    Rows must be sorted by group and, within it, by Gray rank."""
    n = len(codes)
    full = np.uint64(2**64 - 1)
    # levels of the tree, leaves first: first child, end of children, bits, mask of shared bits
    levels = [(np.arange(n), np.arange(n) + 1, codes, np.full(n, full), group)]
    while True:
        _, _, bits, mask, own = levels[-1]
        begins = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        if len(begins) == len(own):
            break
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.r_[begins, len(own)]))
        child = np.flatnonzero(place % FAN_OUT == 0)
        end = np.r_[child[1:], len(own)]
        unlike = np.bitwise_or.reduceat((bits ^ bits[np.repeat(child, end - child)]) | ~mask, child)
        levels.append((child, end, bits[child], ~unlike, own[child]))
    label = np.arange(n)
    roots = levels[-1][4]
    depth = len(levels)
    # the first leaf below each node
    low = [np.arange(n)]
    for child, *_ in levels[1:]:
        low.append(low[-1][child])
    for level in range(1, depth):
        # all below a node with few open bits are close to each other
        child, end, _, mask, _ = levels[level]
        tight = np.flatnonzero(np.bitwise_count(~mask) <= most)
        members = ranges(child[tight], end[tight])
        _merge(label, low[level - 1][members], np.repeat(low[level][tight], (end - child)[tight]))
    compared = 0
    for at in range(0, n, SEARCH_BLOCK):
        query = np.arange(at, min(n, at + SEARCH_BLOCK))
        node = np.searchsorted(roots, group[query])
        seen = np.zeros(len(query), np.uint64)
        spent = np.zeros(len(query), np.int64)
        for level in range(depth - 1, -1, -1):
            child, end, bits, mask, _ = levels[level]
            m = mask[node]
            compared += 0 if level else len(query)
            spent = spent + np.bitwise_count((codes[query] ^ bits[node]) & m & ~seen)
            near = spent <= most
            query, node, spent, m = query[near], node[near], spent[near], m[near]
            sure = spent + np.bitwise_count(~m) <= most  # whatever the open bits are
            _merge(label, query[sure], low[level][node[sure]])
            if level:
                query, node, spent, m = query[~sure], node[~sure], spent[~sure], m[~sure]
                width = end[node] - child[node]
                seen = np.repeat(m, width)
                query, spent = np.repeat(query, width), np.repeat(spent, width)
                node = ranges(child[node], end[node])
    linked = np.flatnonzero(label != np.arange(n))
    return codes[linked], codes[label[linked]], compared


def link_codes(codes: DataFrame, most: int) -> DataFrame:
    """(``a``, ``b``) links that connect every two distinct ``code`` values at
    most ``most`` bits apart, directly or over others that are as close.

    Cut into one block of bits more than may differ, two such codes have a block
    in common.  Each code goes to one group per block, and the tree over a group
    finds its links."""
    blocks = most + 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    part = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [
        F.struct(F.lit(i).alias("block"), F.col("code").bitwiseAND(F.lit(signed(part[i]))).alias("key")) for i in range(blocks)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _with_end(batches):
            if batch is not None:
                now = np.stack([batch.column(c).to_numpy() for c in ("block", "key", "code")])
                kept = now if kept is None else np.concatenate([kept, now], axis=1)
                # the last group may go on in the next batch
                cut = np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(axis=0))
                cut = int(cut[-1]) + 1 if len(cut) else 0
            else:
                cut = kept.shape[1] if kept is not None else 0
            if cut:
                block, key, code = kept[:, :cut]
                group = np.cumsum(np.r_[0, (block[1:] != block[:-1]) | (key[1:] != key[:-1])])
                code = code.view(np.uint64)
                order = np.lexsort([gray_rank(code), group])
                a, b, _ = group_links(code[order], group, most)
                kept = kept[:, cut:]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        codes.select("code", F.explode(F.array(*keys)).alias("_at"))
        .select(F.col("_at.block").cast("long").alias("block"), "_at.key", "code")
        .repartition("block", "key")
        .sortWithinPartitions("block", "key")
        .mapInArrow(run, "a long, b long")
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle: int = 5, most: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(``key``, ``fingerprint``, ``component``) per row of ``docs``.

    ``component`` is the smallest key among the documents reachable over
    links of at most ``most`` differing bits, the document itself included.
    Equal fingerprints are folded first, so a passage copied a million times
    is one fingerprint.  NULL and empty texts and texts of white space have
    fingerprint 0 and are linked like any other.  Rows with equal keys are
    listed one by one; a row without a key gets a fingerprint and its
    component, but never names one unless all its members lack a key.  Texts may
    have any length, other columns are ignored, and an empty table gives no rows.
    """
    prints = cut_lineage(fingerprint(docs, shingle, key, text))
    codes = cut_lineage(prints.groupBy("code").agg(F.min("id").alias("low")))
    roots = connected_components(link_codes(codes, most)).select(F.col("node").alias("code"), "root")
    rooted = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component"))
    names = rooted.join(lowest, "root").select("code", "component")
    return prints.join(names, "code").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component"
    )
