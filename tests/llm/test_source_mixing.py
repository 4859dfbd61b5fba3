"""Source mixing against a plain water-filling."""

from collections import defaultdict

from pyspark.sql import functions as F

from wareloom.llm.source_mixing import mix, plan_mix


def plain_targets(sizes, weights, share, cap):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        got = {s: left * w[s] / sum(w[x] for x in free) for s in free} if free else {}
        over = [s for s in free if got[s] > cap * sizes[s]]
        if not over:
            return fixed | got
        fixed |= {s: cap * sizes[s] for s in over}


def rows():
    sources = ["a", "B", "é", None, "zero", "𝄞", "hot"]
    out, i = [], 0
    for k, s in enumerate(sources):
        for j in range(400 if s == "hot" else 60 + 10 * k):
            out.append((i, s, 0 if s == "zero" else (j * 7919 + k) % 50))
            i += 1
    return out


def test_targets_and_taken(spark):
    df = spark.createDataFrame(rows(), "doc_id long, source string, n long")
    plan = plan_mix(df, F.col("n"), (5, 2, 1), 1.5, 2.0)
    got = plan.collect()
    assert len(got) == df.count()
    source = {r[0]: r[1] for r in rows()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 2
    want = plain_targets(dict(sizes), (5, 2, 1), 1.5, 2)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= 0.03 * want[s]
    again = plan_mix(df.repartition(7), F.col("n"), (5, 2, 1), 1.5, 2.0)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_mix_repeats_rows(spark):
    df = spark.createDataFrame([(1, "x", "t", 5), (2, "x", None, 5), (3, None, "u", None)], "doc_id long, source string, copies string, size long")
    out = mix(df, F.col("size"), (1,), 2.0, 2.0)
    assert out.columns == df.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 1, 2, 2]
    assert mix(df.limit(0), F.col("size"), (1,)).count() == 0
