"""The stages one after another on documents made for the test."""

import random

import corpus_pipeline
from wareloom.session import cut_lineage


def test_stages(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12)).capitalize() + "."
    text = lambda n: "\n".join(sentence() for _ in range(n))
    clean = [(i, text(6), "en", rng.choice("ab"), 0) for i in range(40)]
    shared = text(2)
    rows = clean + [
        (50, clean[3][1], "en", "a", 0),  # a copy
        (51, text(4) + "\n" + shared, None, None, None),
        (52, shared + "\n" + text(4), "en", "b", 0),
        (53, None, "en", "b", 0),
        (54, "SALE!! NOW!! " * 40, "en", "b", 0),
        (55, text(5), "en", "a", 0),
        (55, text(5), "en", "a", 0),
        (None, text(5), "en", "a", 0),
        (None, text(5), "en", "b", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = cut_lineage(stage(spark, docs, ""))
        kept.append({(r.doc_id, r.text) for r in docs.collect()})
        assert docs.columns[: len(columns)] == columns
    ids = [{i for i, _ in some} for some in kept]
    assert ids[0] == {i for i, *_ in rows} - {53, 54}
    # a copy goes; different texts with one id or none stay
    assert ids[1] == ids[0] - {50} and len(kept[1]) == len(ids[1]) + 2
    cut = dict(kept[2])
    assert {(i, t) for i, t in kept[2] if i in (None, 55)} == {(i, t) for i, t, *_ in rows if i in (None, 55)}
    assert ids[2] == ids[1] and shared in cut[51] and shared not in cut[52] and len(cut[52]) > 100
    assert all(cut[i] == t for i, t, *_ in clean)
    assert ids[3] <= ids[2] and docs.columns[-1] == "pieces" and all(r.pieces for r in docs.collect())
    empty = docs.limit(0).drop("pieces")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
