"""Byte passages of earlier documents against a plain search."""

import hashlib
import random

import pytest

from wareloom.llm import anchors, repeated_bytes
from wareloom.llm.repeated_bytes import merge_runs, read_run, remove_repeated


def plain(rows, length):
    first = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["th", "an", "é", "er ", "on", " ", "\n", "in", "\0"]) for _ in range(rng.randrange(1, 5)))
    passages = ["".join(word() for _ in range(rng.randrange(10, 80))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 51), (5, "ab" * 300), (6, "ba" * 40), (7, "x" * 500)]
    for i in range(10, 130):
        text = "".join(rng.choice([rng.choice(passages), word(), "".join(word() for _ in range(20))]) for _ in range(rng.randrange(1, 9)))
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "!" + text[at + 1 :]
        rows.append((i, text))
    return rows + [(200, rows[20][1]), (201, rows[20][1])]


@pytest.mark.parametrize("seed, length", [(1, 50), (2, 50), (3, 33)])
def test_equals_plain_search(spark, monkeypatch, seed, length):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeated_bytes, "CHUNK", 700)
    rows = made(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated(df, length).collect()}
    assert got == plain(rows, length)


def test_common_phrase_is_spread(spark, monkeypatch):
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeated_bytes, "MOST_PLACES", 40)
    through_shards, alone_in = repeated_bytes.through_shards, spark.sparkContext.accumulator(0)

    def watched(*given):
        *before, solve, apply, schema = given

        def small(told, alone):
            alone_in.add(int(alone))
            size = 0
            for shared, *_ in merge_runs([read_run(n, data) for n, data in told]):
                size = size + 1 if shared >= 24 else 1
                assert alone or size <= 40
            return solve(told, alone)

        return through_shards(*before, small, apply, schema)

    monkeypatch.setattr(repeated_bytes, "through_shards", watched)
    rng = random.Random(5)
    other = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    near = [other(15) for _ in range(30)]
    phrase = "a phrase that many of the texts have"
    rows = [(i, other(60) + rng.choice(near) + phrase + rng.choice(near) + other(60)) for i in range(1000, 1400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated(df).collect()}
    assert got == plain(rows, 50)
    assert alone_in.value > 1


def test_large_group_is_compared_in_turn(monkeypatch):
    rng = random.Random(6)
    group = []
    for run in range(60):
        left, right = rng.randrange(0, 7), rng.randrange(10, 17)
        if left + right < 16:
            left = 16 - right
        around = bytes(rng.choice(b"ab") for _ in range(right - 8 + left))
        group.append((run, b"the gram" + around + bytes((right, left + 1)), rng.randrange(1000)))
    told = []
    for size in (1000, 10):
        monkeypatch.setattr(repeated_bytes, "GROUP", size)
        told.append([[] for _ in group])
        repeated_bytes.answer(group, 16, told[-1])
    assert told[0] == told[1]


def test_empty_table_and_missing_keys(spark):
    df = spark.createDataFrame([(None, "y" * 80), (1, "y" * 80)], "doc_id long, text string")
    assert [(r.id, r.kept) for r in remove_repeated(df).collect()] == [(1, "y" * 80)]
    assert remove_repeated(df.limit(0)).count() == 0


def test_loser_tree_merges_in_order():
    rng = random.Random(0)
    runs = [sorted({bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(40))}) for _ in range(7)]

    def coded(run):
        last = b""
        for s in run:
            n = next((i for i, (a, b) in enumerate(zip(last, s)) if a != b), min(len(last), len(s)))
            yield n, s, 0
            last = s

    out = list(merge_runs([coded(r) for r in runs]))
    assert [s for _, _, s, _ in out] == sorted(s for r in runs for s in r)
    for (_, _, a, _), (n, _, b, _) in zip(out, out[1:]):
        assert a[:n] == b[:n] and (a[n : n + 1] != b[n : n + 1] or a == b)
