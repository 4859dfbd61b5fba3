"""The conversation trie against one built from whole rebuilt texts."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wareloom.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"
FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(rows, base, head):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(v, key=lambda t: t[0])] for c, v in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        turns = tuple(own.get(base(c), [])[: head(c)] + own[c][head(c) :])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    kids = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in members}
    return {
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(kids[n]),
            sum(not kids[m] for m in below[n]),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below[n] if m),
            hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest(),
        )
        for n in members
    }


def built(spark, rows, **how):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4, F.rand(3))
    return prefix_trie.build_trie(df, size=F.size(F.array_remove(F.split("text", " "), "")), **how).select(FIELDS).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_trie_of_whole_texts(spark, seed):
    rng = random.Random(seed)
    # invented turns, few enough that conversations meet
    rows = [
        (c, None if t == 0 and c % 5 == 0 else t, rng.choice(["user", None]), rng.choice(["yes", "no no", None, ""]))
        for c in rng.sample(range(90), 60)
        for t in range(rng.randint(1, 6))
    ]
    rows += [(61_000, t, "user", "again") for t in range(300)]  # one very long conversation
    rows += [(c, 0, "user", "same") for c in range(100_000, 100_050)]
    base, head = (lambda c: c - c % 20), (lambda c: zlib.crc32(str(c).encode()) % 4)
    conv = F.col("conv")
    got = built(spark, rows, base=conv - conv % 20, head=F.crc32(conv.cast("string")) % 4)
    want = brute(rows, base, head)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("weak", ["turn", "sequence"])
def test_colliding_hashes_are_replaced(spark, monkeypatch, weak):
    # invented turns: each conversation says another word of the same length
    rows = [(c, t, "user", f"w{c + 10}" if t == 0 else "so") for c in range(12) for t in range(2)]
    tried = []
    make, pack = prefix_trie._Hashes, prefix_trie._packed

    def hashes(attempt):
        tried.append(attempt)
        made = make(attempt)
        if weak == "turn" and not attempt:
            made.turn = lambda role, text: F.length(text).cast("long")
        return made

    monkeypatch.setattr(prefix_trie, "_Hashes", hashes)
    if weak == "sequence":
        monkeypatch.setattr(prefix_trie, "_packed", lambda lanes: pack(lanes) if len(tried) > 1 else [lanes[0] % 5, lanes[1] * 0])
    got = built(spark, rows)
    assert {tuple(r) for r in got} == brute(rows, lambda c: c, lambda c: 0)
    assert tried == [0, 1]


def test_empty_and_missing(spark):
    # invented rows
    assert built(spark, []) == []
    assert built(spark, [(None, 1, "a", "b")]) == []
    long = [(1, 1, "a", "word " * 100_000), (2, 1, "a", "word " * 100_000), (2, 1, "a", "word " * 100_000)]
    assert {tuple(r) for r in built(spark, long)} == brute(long, lambda c: c, lambda c: 0)
