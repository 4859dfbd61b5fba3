"""Merkle manifest against a plain recursive build."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from wareloom.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute(nodes):
    """Root and, per leaf, the siblings on its way up."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, upper = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for leaf in members[a + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            up.append(sha("".join(run)))
            upper.append([x for m in members[a : a + 8] for x in m])
        nodes, members = up, upper
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 8, "b": 9, None: 1}, {"b": 513, "é": 64, "Z": 1300, "a": 65}])
def test_equals_plain_build(spark, sizes):
    # invented rows: group, id and a digest of both
    rows = [(g, i * 3, sha(f"{g}/{i}")) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5, F.rand(1))
    got = {
        (r.row.lang, r.row.doc_id): r
        for r in merkle.manifest(df, "lang", "doc_id")
        .select("*", merkle.fold(F.col("row.leaf"), F.col("path")).alias("folded"), merkle.path_digest(F.col("path")).alias("proof"))
        .collect()
    }
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: brute([r[2] for r in rows if r[0] == g]) for g in order}
    root, above = brute([trees[g][0] for g in order])
    for k, g in enumerate(order):
        for i in range(sizes[g]):
            path = trees[g][1][i] + above[k]
            r = got[(g, i * 3)]
            assert [(s.left, s.right) for s in r.path] == path
            assert (r.group_root, r.root, r.folded) == (trees[g][0], root, root)
            assert r.proof == sha("".join(a + b for a, b in path))


def test_odd_rows(spark):
    # invented rows: repeated rows, NULLs, a clashing column name, an empty table
    rows = [(None, None, "x"), ("a", None, "x"), ("a", 1, None), ("a", 1, None), ("a", 1, "long " * 50_000), ("", 1, "")]
    df = spark.createDataFrame(rows, "path string, place long, root string")
    leaves = df.withColumn("leaf", merkle.digest_of_fields(F.col("path"), F.col("place"), F.col("root")))
    out = merkle.manifest(leaves, "path", "place").withColumn("ok", merkle.fold(F.col("row.leaf"), F.col("path")) == F.col("root"))
    got = out.collect()
    assert len(got) == 6 and all(r.ok for r in got) and len({r.root for r in got}) == 1
    assert merkle.manifest(leaves.limit(0), "path", "place").count() == 0


def test_fields_are_told_apart(spark):
    df = spark.createDataFrame([("é", None, 12)], "a string, b string, c int")
    got = df.select(merkle.digest_of_fields(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == sha("2:é-2:12")
