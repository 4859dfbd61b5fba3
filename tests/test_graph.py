"""Photo graph patterns on a hand-built network (made-up users and files)."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wareloom.operators import graph as G
from wareloom.plans import photos as P

USERS = [(1, "ann"), (6, "bo"), (7, "cy"), (8, "di"), (9, "ed")]
PHOTOS = [(101, "a.jpg", 1), (102, "b.jpg", 1), (103, "c.jpg", 8)]
# activity_id, kind, actor, photo, followed user, dt, text
ACTIVITY = [
    (1, "follow", 7, None, 1, None, None),
    (2, "follow", 7, None, 1, None, None),  # parallel edge
    (3, "follow", 7, None, 7, None, None),  # self follow
    (4, "follow", 6, None, 1, None, None),
    (5, "follow", 8, None, 1, None, None),
    (6, "follow", 8, None, 9, None, None),
    (7, "follow", 8, None, 6, None, None),
    (8, "like", 8, 101, None, "02/30/2024", None),  # not a real date
    (9, "like", 8, 101, None, "03/01/2024", None),  # repeated like
    (10, "like", 1, 102, None, "yesterday", None),  # own photo
    (11, "comment", 6, 103, None, "01/02/2024", "nice"),
    (12, "comment", 7, 103, None, None, "wow"),
    (13, "like", 9, 999, None, "01/01/2024", None),  # unknown photo: dropped
    (14, "follow", 6, None, 42, None, None),  # unknown user: dropped
]


def _graph(spark):
    users = spark.createDataFrame([(u, n, None) for u, n in USERS], "user_id bigint, user_name string, joined_at timestamp_ntz")
    photos = spark.createDataFrame(
        [(p, f, u, None) for p, f, u in PHOTOS], "photo_id bigint, photo_file string, user_id bigint, posted_at timestamp_ntz"
    )
    activity = spark.createDataFrame(
        [(a, k, u, p, t, d, c) for a, k, u, p, t, d, c in ACTIVITY],
        "activity_id bigint, kind string, user_id bigint, photo_id bigint, target_user_id bigint, dt string, comment_text string",
    )
    return P.build_graph(users, photos, activity)


def test_build_drops_dangling_edges_and_bad_dates(spark):
    edges = {r["edge_id"]: r for r in _graph(spark).edges.collect() if r["type"] != "POSTED"}
    assert 13 not in edges and 14 not in edges
    assert edges[8]["dt"] is None and edges[9]["dt"].isoformat() == "2024-03-01"
    assert edges[11]["text"] == "nice" and edges[1]["dst_label"] == "User"


def test_feed_like_count_and_edits(spark):
    g = _graph(spark)
    feed = sorted(tuple(r) for r in P.feed(g, 7).collect())
    # two parallel follows of ann give each of her photos twice; nothing is posted by cy
    assert feed == sorted([(101, "a.jpg", 1), (101, "a.jpg", 1), (102, "b.jpg", 1), (102, "b.jpg", 1)])
    likes = {r["user_id"]: r["like_count"] for r in P.like_counts(g).collect()}
    assert likes == {1: 3, 6: 0, 7: 0, 8: 0, 9: 0}
    edited = P.edit_comments(g, user=6, text="Very good").edges.filter("type = 'COMMENTED'")
    assert {r["edge_id"]: r["text"] for r in edited.collect()} == {11: "Very good", 12: "wow"}
    left = P.unfollow_all(g, user=7).edges.filter("type = 'FOLLOWS'")
    assert {r["edge_id"] for r in left.collect()} == {4, 5, 6, 7}


def test_recommendations(spark):
    g = _graph(spark)
    me = spark.createDataFrame([(6,), (7,)], "user_id bigint")
    recs = sorted((r["user_id"], r["rec_user_id"]) for r in P.recommendations(g, me).collect())
    # bo follows ann, as do cy and di: cy follows itself (so cy is a
    # recommendation) and di follows ed and bo (bo is the asking user)
    # cy follows ann and itself: peers bo and di lead to bo and ed
    assert recs == [(6, 7), (6, 9), (7, 6), (7, 9)]


def test_merge_updates_parallel_edges_and_adds_the_newest(spark):
    edges = _graph(spark).edges
    # made-up news: two likes of a photo liked twice before, and two first comments
    news = spark.createDataFrame(
        [
            ("LIKES", 20, 8, "User", 101, "Photo", None, "2026-01-01"),
            ("LIKES", 21, 8, "User", 101, "Photo", None, "2026-01-02"),
            ("COMMENTED", 22, 9, "User", 101, "Photo", "late", "2026-01-04"),
            ("COMMENTED", 23, 9, "User", 101, "Photo", "early", "2026-01-03"),
        ],
        "type string, edge_id bigint, src_id bigint, src_label string, dst_id bigint, dst_label string, text string, day string",
    ).selectExpr("*", "date(day) AS dt")
    merged = G.merge_edges(edges, news, "day")
    rows = {r["edge_id"]: r for r in merged.where("type != 'POSTED'").collect()}
    assert {rows[8]["dt"].isoformat(), rows[9]["dt"].isoformat()} == {"2026-01-02"}
    assert rows[22]["text"] == "late" and not {20, 21, 23} & set(rows)
    assert merged.count() == edges.count() + 1
    again = G.merge_edges(merged, news, "day")
    assert again.exceptAll(merged).count() == merged.exceptAll(again).count() == 0


def test_edge_properties(spark):
    edges = _graph(spark).edges
    one = G.set_edge_property(edges, "LIKES", F.col("src_id") == 8, "text", F.lit("!"), F.col("dst_id") == 101)
    assert {r["edge_id"] for r in one.where("text = '!'").collect()} == {8, 9}
    none = G.set_edge_property(edges, "LIKES", F.col("src_id") == 8, "text", F.lit("!"), F.col("dst_id") == 102)
    assert none.where("text = '!'").count() == 0
    pairs = spark.createDataFrame([(6, 101)], "src_id bigint, dst_id bigint")
    new, _ = G.create_edges(edges, pairs, "COMMENTED", "User", "Photo", 50, F.lit("hi"), F.lit("2026-01-05"))
    assert [(r["text"], r["dt"].isoformat()) for r in new.collect()] == [("hi", "2026-01-05")]


def _dense_influence(nodes, follows):
    """The linear equations of the ranks, solved directly."""
    at = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    passed = np.zeros((n, n))
    for v in nodes:
        out = [b for a, b in follows if a == v] or nodes
        for u in out:
            passed[at[u], at[v]] = 1 / len(out)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark):
    rng = random.Random(8)
    nodes = list(range(40))
    # node 0 is followed by most, node 1 follows everyone, a third follows nobody
    follows = {(a, 0) for a in range(1, 27)} | {(1, b) for b in nodes if b != 1}
    follows |= {(a, b) for a in range(2, 27) for b in rng.sample(nodes, 3) if a != b}
    got = G.influence(spark.createDataFrame([(v,) for v in nodes], "id long"), spark.createDataFrame(sorted(follows), "src_id long, dst_id long"))
    got = {r["id"]: r["influence"] for r in got.collect()}
    want = _dense_influence(nodes, follows)
    assert all(abs(got[v] / want[v] - 1) < 1e-3 for v in nodes) and abs(sum(got.values()) - 1) < 1e-9
    none = G.influence(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([], "src_id long, dst_id long"))
    assert {r["influence"] for r in none.collect()} == {0.5}


def test_influence_of_a_ring_and_a_chain(spark):
    # a long chain into a ring passes influence on slowly
    follows = [(i, i + 1) for i in range(30)] + [(30, 28)]
    got = G.influence(spark.createDataFrame([(v,) for v in range(31)], "id long"), spark.createDataFrame(follows, "src_id long, dst_id long"))
    want = _dense_influence(list(range(31)), follows)
    assert all(abs(r["influence"] / want[r["id"]] - 1) < 1e-3 for r in got.collect())


def test_followed_together_spreads_a_heavy_follower(spark, monkeypatch):
    monkeypatch.setattr(G, "PAIRED_AT_ONCE", 7)
    rng = random.Random(3)
    follows = {(0, b) for b in range(1, 60)} | {(a, rng.randrange(1, 60)) for a in range(1, 40) for _ in range(4)}
    follows = {(a, b) for a, b in follows if a != b}
    shared = Counter((b, c) for a, b in follows for d, c in follows if a == d and b != c)
    want = set()
    for u in {b for b, _ in shared}:
        best = sorted(((-n, c) for (b, c), n in shared.items() if b == u))[:10]
        want |= {(u, i + 1, c, -n) for i, (n, c) in enumerate(best)}
    got = G.followed_together(spark.createDataFrame(sorted(follows), "src_id long, dst_id long"), 10)
    assert {tuple(r) for r in got.collect()} == want
