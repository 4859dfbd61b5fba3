"""Fingerprints and links against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from wareloom.llm.components import connected_components
from wareloom.llm.hashing import xxh64
from wareloom.llm.simhash import fingerprints_of, gray_rank, group_links, near_duplicates


def plain_fingerprint(text, k=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(5)
    words = ["Ab", "the", "É", "𝄞x", "longer-word-" * 4, "c"]
    made = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 4, 5, 50, 300)]
    return [None, "", "\n\t ", "  One\x0bword ", *made, made[4].replace(" ", "  \n") + " ", "a b c d e f " * 15_000]


def test_hash_equals_library():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    start = rng.integers(0, 4800, 400)
    end = start + rng.integers(0, 200, 400)
    want = [xxhash.xxh64(data[a:b].tobytes(), seed=42).intdigest() for a, b in zip(start, end)]
    assert xxh64(data, start, end).tolist() == want


def test_fingerprints():
    assert fingerprints_of(pa.array(texts()), 4).tolist() == [plain_fingerprint(t) for t in texts()]


def plain_sets(codes, most):
    root = {c: c for c in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= most:
                root[find(a)] = find(b)
    return {frozenset(c for c in root if find(c) == r) for r in map(find, root)}


def close_codes(seed, n=300):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(12)]
    out = {0, 2**64 - 1}
    while len(out) < n:
        c = rng.choice(centres)
        for _ in range(rng.randrange(9)):
            c ^= 1 << rng.randrange(64)
        out.add(c)
    return out


def test_index_links_what_is_close():
    for seed in range(4):
        codes = np.array(sorted(close_codes(seed)), np.uint64)
        codes = codes[np.argsort(gray_rank(codes))]
        a, b, _ = group_links(codes, np.zeros(len(codes), np.int64), 4)
        assert len(a) < len(codes)
        parent = {int(c): {int(c)} for c in codes}
        for x, y in zip(a.tolist(), b.tolist()):
            both = parent[x] | parent[y]
            for m in both:
                parent[m] = both
        assert {frozenset(s) for s in parent.values()} == plain_sets(codes.tolist(), 4)


def test_index_prunes_most_pairs():
    rng = np.random.default_rng(3)
    # codes that share one block of bits, as in a group
    codes = rng.integers(0, 2**51, 20_000).astype(np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    _, _, compared = group_links(codes, np.zeros(len(codes), np.int64), 4)
    assert 0 < compared < 0.3 * len(codes) ** 2


def test_near_duplicates(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(150)] for _ in range(10)]
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    for i in range(100, 260):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = "changed"
        rows.append((i, " ".join(words), None))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "doc_id long, text string, code string")
    got = near_duplicates(df, shingle=4, most=4).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    sets = {c: s for s in plain_sets(list(prints.values()), 4) for c in s}
    for r in got:
        assert int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16
        assert r.component == min(i for i, c in prints.items() if c in sets[prints[r.doc_id]])
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}
