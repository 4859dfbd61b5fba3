"""Nearest labelled examples against a dense comparison, and held-out labels."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from wareloom.llm import toxicity
from wareloom.llm.queries import rate_toxicity


def labelled(spark, n=8000):
    # invented texts: some words go with the label
    rng = random.Random(5)
    rude, plain = [f"bad{i}" for i in range(60 if n > 1000 else 12)], [f"word{i}" for i in range(400)]
    rows = []
    for i in range(n):
        toxic = int(i % 7 == 0)
        words = [rng.choice(plain) for _ in range(30)] + [rng.choice(rude) for _ in range(rng.randint(1, 6) * toxic)]
        rows.append((i, " ".join(rng.sample(words, len(words))), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_neighbours_equal_dense_search(spark):
    docs = labelled(spark)
    found = toxicity.learn(docs.drop("toxic"), docs.drop("text"), "toxic")
    dense = np.zeros((len(found.ids), len(found.hashes)))
    dense[np.repeat(np.arange(len(found.ids)), np.diff(found.first)), found.term] = found.weight
    assert np.allclose(np.linalg.norm(dense, axis=1), 1) and len(found.ids) > 6 * toxicity.BLOCK
    rng = np.random.default_rng(2)
    for _ in range(200):
        term = np.sort(rng.choice(len(found.hashes), 2, replace=False))
        weight = rng.random(2) + 0.1
        weight /= np.linalg.norm(weight)
        near, cosine = found.nearest(term, weight, 5)
        all_cosines = dense[:, term] @ weight
        order = np.lexsort((found.ids, -all_cosines.round(12)))[:5]
        order = order[all_cosines[order] > 0]
        assert near.tolist() == order.tolist() and np.allclose(cosine, all_cosines[order])
    # the bounds spare most blocks
    assert found.scanned < 200 * len(found.ids) / toxicity.BLOCK / 2


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = rate_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic = out["toxic"] == 1
    assert toxic.sum() > 80 and (out["predicted"][toxic] == 1).mean() > 0.75
    assert (out["predicted"][~toxic] == 0).mean() > 0.98


def test_odd_rows(spark):
    docs = labelled(spark, 400)
    # invented rows: no text, no words, a very long text, no id, repeated rows, a clashing column
    odd = spark.createDataFrame(
        [(None, None), (1, ""), (1, "..."), (2, "bad1 bad2 " * 60_000), (3, "BAD1, Bad2!"), (3, "BAD1, Bad2!")], "doc_id long, text string"
    ).withColumn("score", F.lit("x"))
    examples = toxicity.learn(docs, docs.unionByName(docs).select("doc_id", "toxic"), "toxic")
    got = [(r.score, len(r.neighbours)) for r in toxicity.score(odd, examples).collect()]
    assert got[:3] == [(examples.share, 0)] * 3 and got[3][0] > 0.7 and got[4] == got[5] and got[4][0] > 0.7
    assert toxicity.score(odd.limit(0), examples).count() == 0
    for labels in (docs.select("doc_id", "toxic").limit(0), docs.select("doc_id", F.lit(1).alias("toxic")), docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))):
        none = toxicity.learn(docs, labels, "toxic")
        assert {r.score for r in toxicity.score(odd, none).collect()} == {none.share}


def test_examples_are_bounded(spark):
    docs = labelled(spark, 400).withColumn("text", F.when(F.col("doc_id") % 3 == 0, "same text").otherwise(F.col("text")))
    assert len(toxicity.learn(docs, docs.select("doc_id", "toxic"), "toxic", max_examples=50).ids) <= 50
