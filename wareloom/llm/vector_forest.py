"""Approximate nearest neighbours through a forest of random-projection trees.

Each tree splits a sample of the vectors by hyperplanes between two random
ones of them until few are left.  Every vector is then sent down all trees to
its leaves.  A query searches all trees at once: one priority queue holds the
branches of every tree by how far the query is on the wrong side of them, and
the best leaves are opened first.  Spark joins the leaves with the vectors in
them, and what is found there is ranked by the exact inner product.

Inner products favour long vectors, so the trees work on vectors lengthened by
one coordinate that gives all of them the same norm.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.session import cut_lineage

#: Most vectors that the trees are grown on; all vectors are put in them.
SAMPLE_ROWS = 50_000
TREES = 8
LEAF_ROWS = 512
#: Leaves opened for each query, over all trees.
OPENED = 130
#: Most vectors of a leaf that are compared in one task.
PART_ROWS = 4096


class Forest:
    """Flat arrays of nodes: node ``i`` has a plane, an offset and two children;
    a negative child is a leaf."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf: int = LEAF_ROWS, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.planes, self.offsets, self.children, self.roots = [], [], [], []
        self.leaves = 0
        for _ in range(trees):
            self.roots.append(self._grow(sample, np.arange(len(sample)), leaf, rng))
        self.planes = np.array(self.planes, np.float32).reshape(-1, sample.shape[1])
        self.offsets = np.array(self.offsets, np.float32)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        side = None
        if len(rows) > leaf:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            along = sample[rows] @ (a - b)
            cut = np.median(along)
            side = along > cut
        if side is None or not side.any():  # few or equal vectors
            self.leaves += 1
            return -self.leaves
        node = len(self.planes)
        self.planes.append(a - b)
        self.offsets.append(cut)
        self.children.append((0, 0))
        self.children[node] = (self._grow(sample, rows[~side], leaf, rng), self._grow(sample, rows[side], leaf, rng))
        return node

    def leaf_of(self, vectors: np.ndarray, root: int) -> np.ndarray:
        """The leaf of one tree that each vector belongs to."""
        node = np.full(len(vectors), root)
        while True:
            open_ = np.flatnonzero(node >= 0)
            if not len(open_):
                return -node
            at = node[open_]
            right = np.einsum("ij,ij->i", vectors[open_], self.planes[at]) > self.offsets[at]
            node[open_] = self.children[at, right.astype(int)]

    def search(self, queries: np.ndarray, opened: int) -> Iterator[list[int]]:
        """The leaves to open for each query, best first, from all trees."""
        for begin in range(0, len(queries), 256):
            sides = queries[begin : begin + 256] @ self.planes.T - self.offsets if len(self.planes) else np.zeros((256, 0))
            for side in sides[: len(queries) - begin]:
                far = side.tolist()
                waiting = [(0.0, i, root) for i, root in enumerate(self.roots)]
                found: list[int] = []
                tie = len(waiting)
                while waiting and len(found) < opened:
                    wrong, _, node = heapq.heappop(waiting)
                    while node >= 0:
                        right = far[node] > 0
                        tie += 1
                        heapq.heappush(waiting, (max(wrong, abs(far[node])), tie, int(self.children[node, 1 - right])))
                        node = int(self.children[node, int(right)])
                    found.append(-node)
                yield found


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def best_in(ids: np.ndarray, vectors: np.ndarray, query: int, vector: np.ndarray, scores: np.ndarray, k: int):
    """The ``k`` best of ``ids`` but ``query`` itself, ties to the smaller id;
    ``scores`` are close enough to choose by, then each is computed alike."""
    if len(ids) > k + 1:
        scores = np.where(ids == query, -np.inf, scores)
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge - 1e-9 * max(1.0, abs(edge)))
    else:
        near = np.arange(len(ids))
    near = near[ids[near] != query]
    exact = (vectors[near] * vector).sum(axis=1)
    order = np.lexsort([ids[near], -exact])[:k]
    return ids[near][order], exact[order]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(``id``, ``v`` as doubles, ``norm2``) of the vectors that are not NULL,
    not zero, and hold only finite numbers."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col(key).cast("long").alias("id"), v.alias("v"))
    return rows.withColumn("norm2", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).where("norm2 > 0")


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int, key: str = "id", vector: str = "vector", opened: int = OPENED
) -> DataFrame:
    """(``query_id``, ``rank``, ``neighbour``, ``score``): for each query the
    ``k`` vectors found with the largest inner product, from rank 1, ties to
    the smaller key; a query is not its own neighbour.

    Vectors that are NULL, zero or not finite take no part, and neither do
    rows without an integer key; all others must have one length.  Of rows
    with equal keys each is compared, and the best one counts.  The trees are
    grown on at most ``SAMPLE_ROWS`` vectors picked by a hash of their key.  A
    query with fewer than ``k`` vectors in its leaves gets those it has."""
    rows = cut_lineage(usable(vectors, key, vector))
    about = rows.agg(F.count("*").alias("n"), F.max("norm2").alias("top"), F.max(F.size("v")).alias("size")).first()
    spark = rows.sparkSession
    schema = "query_id long, rank int, neighbour long, score double"
    if not about.n:
        return spark.createDataFrame([], schema)
    size, top = about["size"], about.top
    share = min(1.0, SAMPLE_ROWS / about.n)
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(np.ceil(share * 1_000_000))))
    sample = chosen.select("v", "norm2").toArrow()

    def lengthened(v: np.ndarray, norm2: np.ndarray | None = None) -> np.ndarray:
        last = np.zeros(len(v)) if norm2 is None else np.sqrt(np.maximum(0.0, top - norm2))
        return np.c_[v, last].astype(np.float32)

    forest = Forest(lengthened(_matrix(sample.column("v").combine_chunks(), size), sample.column("norm2").to_numpy()))
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = lengthened(_matrix(batch.column("v"), size), batch.column("norm2").to_numpy())
            for root in shared.value.roots:
                leaf = shared.value.leaf_of(v, root)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("id"), batch.column("v")], ["leaf", "id", "v"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = list(shared.value.search(lengthened(_matrix(batch.column("v"), size)), opened))
            own = np.repeat(np.arange(batch.num_rows), [len(x) for x in leaves])
            flat = np.array([x for some in leaves for x in some], np.int64)
            for at in range(0, len(flat), 20_000):
                part = pa.array(own[at : at + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[at : at + 20_000]), batch.column("id").take(part), batch.column("v").take(part)], ["leaf", "id", "v"]
                )

    def compare(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if asked.num_rows and held.num_rows:
            ids, x = held.column("id").to_numpy(), _matrix(held.column("v").combine_chunks(), size)
            q_ids, q = asked.column("id").to_numpy(), _matrix(asked.column("v").combine_chunks(), size)
            for at in range(0, len(q), 512):
                for i, scores in enumerate(q[at : at + 512] @ x.T, at):
                    found, exact = best_in(ids, x, q_ids[i], q[i], scores, k)
                    out[0].append(np.full(len(found), q_ids[i]))
                    out[1].append(found)
                    out[2].append(exact)
        join = lambda parts, kind: pa.array(np.concatenate([np.zeros(0, kind), *parts]).astype(kind))
        return pa.table([join(out[0], np.int64), join(out[1], np.int64), join(out[2], np.float64)], ["query_id", "neighbour", "score"])

    leaves = "leaf long, id long, v array<double>"
    held = cut_lineage(rows.mapInArrow(place, leaves))
    # a leaf that holds many equal or close vectors is compared in several parts
    parts = held.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    held = held.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts").cast("long")).cast("int"))
    asked = usable(queries, key, vector).mapInArrow(search, leaves).join(parts, "leaf")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["leaf", "part", "id", "v"]
    found = (
        asked.select(columns)
        .groupBy("leaf", "part")
        .cogroup(held.select(columns).groupBy("leaf", "part"))
        .applyInArrow(compare, "query_id long, neighbour long, score double")
    )
    found = found.groupBy("query_id", "neighbour").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "neighbour", "score")
