"""Piece encoding against all segmentations, and decoding to the text."""

import math
import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from wareloom.llm.pieces import SPACE, PieceModel, decode, encode, log_probabilities


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_score(text, scores):
    """The best sum of scores over all segmentations, by plain recursion."""
    if not text:
        return 0.0
    return max((best_score(text[n:], scores) + scores[text[:n]] for n in range(1, len(text) + 1) if text[:n] in scores), default=-1e9)


def test_best_segmentation(path):
    rng = random.Random(1)
    model = PieceModel(path)
    pieces = {p: (i, -rng.random() * 5) for i, p in enumerate(["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bb", SPACE, SPACE + "a"])}
    model.load(pieces)
    scores = {p: s for p, (_, s) in pieces.items()}
    names = list(pieces)
    for _ in range(300):
        text = "".join(rng.choice("abc ") for _ in range(rng.randrange(1, 11)))
        found = [names[i] for i in model.best(text)]
        assert "".join(found) == text.replace(" ", SPACE)
        assert abs(sum(scores[p] for p in found) - best_score(text.replace(" ", SPACE), scores)) < 1e-9


def test_round_trip(spark, path, data_root):
    texts = [None, "", " ", "  two  spaces ", "a\tb\n\n c\n", "é 𝄞 \x00 ▁x 　", "no" * 40_000, "w " * 20_000]
    real = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect()]
    rows = [(i, t, "k") for i, t in enumerate(texts + real + real[:3])]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc string").repartition(3)
    coded = encode(df, path)
    library = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in decode(coded, path).collect()}
    assert len(got) == len(rows) and coded.columns == [*df.columns, "pieces"]
    for i, t, _ in rows:
        assert got[i].decoded == (t or "")
        if "▁" not in (t or ""):
            assert library.decode(list(got[i].pieces)) == (t or "")
    assert encode(df.limit(0), path).count() == 0


def test_takes_no_more_pieces_than_merging(path, data_root):
    texts = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].drop_null()
    merged = SentencePieceProcessor(model_file=path).encode(texts.to_pylist())
    assert pc.sum(pc.list_value_length(PieceModel(path).encode(texts.combine_chunks()))).as_py() <= sum(map(len, merged))


def test_scores_that_are_no_ranks_stay():
    scores = {"a": (3, -1.5), "b": (4, -2.0)}
    assert log_probabilities(scores) == scores
    ranked = log_probabilities({"a": (3, 0.0), "b": (4, -7.0)})
    assert ranked["a"][1] > ranked["b"][1] and abs(sum(math.exp(s) for _, s in ranked.values()) - 1) < 1e-9


def test_columns_of_the_same_name_are_replaced(spark, path):
    df = spark.createDataFrame([(1, "one two", "old", "x")], "id int, text string, Pieces string, ids string")
    coded = encode(df, path)
    assert coded.columns == ["id", "text", "ids", "pieces"]
    row = decode(coded, path, text="text").first()
    assert (row.id, row.ids, row.text) == (1, "x", "one two")
