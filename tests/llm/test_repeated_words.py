"""Repeated word windows against a plain search, and the index behind them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from wareloom.llm import anchors, repeated_words
from wareloom.llm.repeated_words import FMIndex, remove_repeated, suffix_order


def plain(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for p in range(len(w) - length + 1):
            if windows[tuple(w[p : p + length])] > 1:
                gone.update(range(p, p + length))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made(seed, length):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "é", "and", "\0", "x.", *[f"w{i}" for i in range(60)]]
    run = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [run(rng.randrange(length - 5, 3 * length)) for _ in range(10)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a " * (length - 1)), (4, "b " * length), (5, "c " * (length + 1)), (6, "d e " * 90)]
    for i in range(10, 110):
        words = [w for _ in range(rng.randrange(1, 6)) for w in rng.choice([rng.choice(passages), run(20), run(3)])]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    return [*rows, rows[15], (200, rows[15][1])]


@pytest.mark.parametrize("seed, length", [(1, 35), (2, 12), (3, 35)])
def test_equals_plain_search(spark, monkeypatch, seed, length):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 15_000)
    rows = made(seed, length)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    got = sorted((r.id, r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated(df, length).collect())
    assert got == plain(rows, length)
    assert remove_repeated(df.limit(0)).count() == 0


def test_common_phrase_is_not_indexed(spark, monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(repeated_words, "MOST_PLACES", 40)
    through_shards, alone_in = repeated_words.through_shards, spark.sparkContext.accumulator(0)

    def watched(*given):
        *before, solve, apply, schema = given

        def small(told, alone):
            alone_in.add(int(alone))
            assert alone or sum(n for n, _ in told) <= 80
            return solve(told, alone)

        return through_shards(*before, small, apply, schema)

    monkeypatch.setattr(repeated_words, "through_shards", watched)
    rng = random.Random(5)
    other = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    phrase = other(28)
    rows = [(i, f"{other(40)} {phrase} {other(40)}") for i in range(300)]
    rows += [(300 + i, " ".join([other(20), *rows[i][1].split()[20:88], other(20)])) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.id, r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated(df).collect())
    assert got == plain(rows, 35) and any(r[2] for r in got)
    assert alone_in.value > 1


def test_backward_search_counts_occurrences():
    rng = np.random.default_rng(3)
    text = np.r_[rng.integers(1, 7, 400), 0]
    index = FMIndex(text, suffix_order(text))
    for _ in range(200):
        n = int(rng.integers(1, 5))
        pattern = rng.integers(1, 7, n)
        low, high = np.array([0]), np.array([len(text)])
        for c in pattern[::-1]:
            low, high = index.extend(np.array([c]), low, high)
        assert high[0] - low[0] == sum((text[i : i + n] == pattern).all() for i in range(len(text) - n + 1))
