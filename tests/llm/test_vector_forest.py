"""Neighbours against brute force: recall, order, ties and odd vectors."""

import os

import numpy as np

from wareloom.llm.vector_forest import nearest


def brute(ids, x, q, k):
    score = x @ x[ids == q][0]
    order = np.lexsort([ids, -score])
    return [int(i) for i in ids[order] if i != q][:k]


def test_recall_on_embeddings(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = df.toPandas()
    ids, x = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), float)
    got = {}
    for r in nearest(df.where("vec_id % 20 = 0"), df, 20, "vec_id", "embedding").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.neighbour, r.score))
    assert set(got) == {int(i) for i in ids if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21))
        assert [(-f[2], f[1]) for f in found] == sorted((-f[2], f[1]) for f in found)
        hits += len({f[1] for f in found} & set(brute(ids, x, q, 20)))
    assert hits / (20 * len(got)) >= 0.95


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(300)] + [(300, None), (301, [0.0, 0.0]), (302, [float("nan"), 1.0]), (303, [None, 1.0]), (304, [2.0, 1.0])]
    df = spark.createDataFrame(rows, "id long, vector array<float>")
    got = [(r.query_id, r.rank, r.neighbour, r.score) for r in nearest(df.where("id in (1, 300, 301, 302)"), df, 3).collect()]
    assert sorted(got) == [(1, 1, 304, 2.0), (1, 2, 0, 1.0), (1, 3, 2, 1.0)]
    few = nearest(df.where("id = 304"), df.where("id in (5, 304)"), 3).collect()
    assert [(r.neighbour, r.score) for r in few] == [(5, 2.0)]
    assert nearest(df, df.limit(0), 3).count() == 0
