"""The preference classifier: held-out accuracy, odd rows and its loss."""

import os

import numpy as np
from pyspark.sql import functions as F

from wareloom.llm import quality_ranking
from wareloom.llm.quality_ranking import fit_pairs, measure, score


def train(rows, **options):
    return quality_ranking.train(measure(rows).join(rows.select("doc_id", "label"), "doc_id"), **options)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").withColumnRenamed("quality", "label")
    held = F.col("doc_id") % 3 == 0
    model = train(rows.where(~held))
    out = score(rows.where(held), model).select("doc.label", "score").toPandas()
    right = (out["score"] >= 0.5) == (out["label"] == 1)
    assert len(out) > 50 and right.mean() > 0.95


def test_order_is_learnt():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 3))
    worth = x @ np.array([2.0, -1.0, 0.0])
    w = fit_pairs(x[worth > 0.5], x[worth < -0.5])
    assert w[0] > 0 > w[1] and abs(w[2]) < 0.2 * w[0]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, 1), ("", 0), ("x " * 50_000, 1), (None, None), ("a", 5)], "text string, label int")
    rows = rows.withColumn("doc_id", F.monotonically_increasing_id())
    model = train(rows)
    out = score(rows.withColumnRenamed("label", "score"), model).collect()
    assert len(out) == 5 and all(0 < r["score"] < 1 for r in out)
    same = train(rows.where("label = 1"))
    assert {r["score"] for r in score(rows, same).collect()} == {0.5}
    assert score(rows.limit(0), train(rows.limit(0))).count() == 0


def test_a_common_text_stays_within_the_sample(spark, monkeypatch):
    # invented rows: one text fills a third of the labels
    rows = [(i, "the same words again" if i % 3 == 0 else f"word{i} other{i}! " * 5, int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    seen = []
    fit = quality_ranking.fit_pairs
    monkeypatch.setattr(quality_ranking, "fit_pairs", lambda a, b: seen.append((len(a), len(b))) or fit(a, b))
    model = train(df, max_rows=90)
    good, bad = seen[0]
    assert good + bad <= 90 and 10 < good < 50
    out = score(df, model).select("doc.label", "score").toPandas()
    assert ((out["score"] > 0.5) == (out["label"] == 1)).mean() > 0.95
