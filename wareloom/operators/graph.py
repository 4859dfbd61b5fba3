"""Property graphs as two DataFrames and fixed-length patterns as joins.

``vertices(id, label, name, file)`` and
``edges(type, edge_id, src_id, src_label, dst_id, dst_label, text, dt)``.
Ids are unique within a label, so an endpoint is the pair (label, id).
Parallel edges are ordinary repeated rows.  Every pattern has a fixed
number of hops, so each hop is one equi-join on an endpoint.  Only
:func:`influence` follows paths of any length, one hop a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.session import cut_lineage

EDGE_COLUMNS = ("type", "edge_id", "src_id", "src_label", "dst_id", "dst_label", "text", "dt")


def of_type(edges: DataFrame, edge_type: str) -> DataFrame:
    return edges.filter(F.col("type") == edge_type)


def set_edge_property(
    edges: DataFrame, edge_type: str, src_match: Column, prop: str, value: Column, dst_match: Column | None = None
) -> DataFrame:
    """Set ``prop`` on every edge of ``edge_type`` whose source matches and,
    where ``dst_match`` is given, whose target does too."""
    match = src_match if dst_match is None else src_match & dst_match
    hit = (F.col("type") == edge_type) & F.coalesce(match, F.lit(False))
    return edges.withColumn(prop, F.when(hit, value).otherwise(F.col(prop)))


def delete_edges(edges: DataFrame, edge_type: str, src_match: Column) -> DataFrame:
    """Remove outgoing edges of ``edge_type`` whose source matches; nodes and
    incoming edges stay."""
    hit = (F.col("type") == edge_type) & F.coalesce(src_match, F.lit(False))
    return edges.filter(~hit)


def create_edges(
    edges: DataFrame,
    pairs: DataFrame,
    edge_type: str,
    src_label: str,
    dst_label: str,
    first_id: int,
    text: Column | None = None,
    dt: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add one edge per distinct ``(src_id, dst_id)`` of ``pairs``, even where
    an edge of the type already exists.  Returns ``(new_edges, all_edges)``;
    new edge ids start after ``first_id`` and are unique.  ``text`` and ``dt``
    become properties of the new edges."""
    text, dt = (F.lit(None) if value is None else value for value in (text, dt))
    new = (
        pairs.select("src_id", "dst_id")
        .distinct()
        .select(
            F.lit(edge_type).alias("type"),
            (F.lit(first_id) + F.monotonically_increasing_id() + 1).cast("long").alias("edge_id"),
            "src_id",
            F.lit(src_label).alias("src_label"),
            "dst_id",
            F.lit(dst_label).alias("dst_label"),
            text.cast("string").alias("text"),
            dt.cast("date").alias("dt"),
        )
    )
    return new, edges.unionByName(new)


ENDS = ["type", "src_id", "src_label", "dst_id", "dst_label"]


def merge_edges(edges: DataFrame, batch: DataFrame, newest_by: str) -> DataFrame:
    """Update the edges that ``batch`` names by type and endpoints, and add those
    that don't exist.

    Of several batch rows with equal type and endpoints the one largest in
    ``newest_by``, then ``edge_id``, counts.  All parallel stored edges take its
    text and date, nulls included, and keep their ids.
    """
    news = batch.groupBy(*ENDS).agg(F.max(F.struct(newest_by, "edge_id", "text", "dt")).alias("_new"))
    changed = F.col("_new").isNotNull()
    updated = edges.join(news, ENDS, "left").select(
        *ENDS,
        "edge_id",
        *(F.when(changed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ("text", "dt")),
    )
    added = news.join(edges.select(*ENDS), ENDS, "left_anti").select(*ENDS, "_new.edge_id", "_new.text", "_new.dt")
    return updated.unionByName(added).select(*EDGE_COLUMNS)


def two_hop(first: DataFrame, second: DataFrame) -> DataFrame:
    """Paths ``a -first-> b -second-> c``: one row per path, as
    ``(a, b, c)`` ids; ``first`` and ``second`` are edge sets."""
    f = first.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"), F.col("dst_label").alias("_bl"))
    s = second.select(F.col("src_id").alias("b"), F.col("src_label").alias("_sl"), F.col("dst_id").alias("c"))
    return f.join(s, "b").filter(F.col("_bl") == F.col("_sl")).select("a", "b", "c")


def recommend(follows: DataFrame, me: DataFrame) -> DataFrame:
    """``(me, rec)`` for paths me -> common <- peer -> rec with peer and rec
    not me and no edge me -> rec; distinct.

    The fan-out is cut early: (me, peer) pairs are made distinct before the
    third hop, so a common neighbour followed by everyone costs one row per
    peer rather than one per path.
    """
    f = follows.select("src_id", "dst_id")
    mine = f.join(me.select(F.col("user_id").alias("src_id")).distinct(), "src_id").select(
        F.col("src_id").alias("me"), F.col("dst_id").alias("common")
    )
    peers = (
        mine.distinct()
        .join(f.select(F.col("src_id").alias("peer"), F.col("dst_id").alias("common")), "common")
        .filter(F.col("peer") != F.col("me"))
        .select("me", "peer")
        .distinct()
    )
    recs = (
        peers.join(f.select(F.col("src_id").alias("peer"), F.col("dst_id").alias("rec")), "peer")
        .filter(F.col("rec") != F.col("me"))
        .select("me", "rec")
        .distinct()
    )
    followed = mine.select("me", F.col("common").alias("rec")).distinct()
    return recs.join(followed, ["me", "rec"], "left_anti")


#: Hops between two writes of the running ranks.
HOPS_PER_CUT = 3
#: Of the nodes one node points to, so many are paired in one group of rows.
PAIRED_AT_ONCE = 500


def links(edges: DataFrame, edge_type: str) -> DataFrame:
    """Distinct ``(src_id, dst_id)`` of one edge type, without edges of a node
    to itself."""
    return of_type(edges, edge_type).where("src_id != dst_id").select("src_id", "dst_id").distinct()


def influence(nodes: DataFrame, follows: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(id, influence)`` of every node: with N nodes it is
    ``(1 - damping) / N`` plus ``damping`` times what followers pass on.  A
    follower shares its own influence equally among those it follows, one who
    follows nobody among all nodes.  All influences add up to 1.

    ``follows`` are distinct pairs (:func:`links`) of ``nodes.id``.  What nodes
    that follow nobody share out is the same for everyone, so it only scales the
    result: each round passes on what arrived in the last one, starting from
    equal amounts, and the sums are scaled to 1 at the end.  Rounds end when no
    node's sum grows by more than ``tolerance`` of itself.  A round is a join and
    a partial aggregate, so neither a much-followed node nor one that follows
    many gathers in a task; the running sums are written every few rounds.
    """
    shares = follows.groupBy("src_id").agg((F.lit(damping) / F.count("*")).alias("share"))
    passes = cut_lineage(follows.join(shares, "src_id").select(F.col("src_id").alias("id"), "dst_id", "share"))
    ranks = cut_lineage(nodes.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("arrived")))
    while (ranks.agg(F.max(F.col("arrived") / F.col("total"))).first()[0] or 0.0) > tolerance:
        for _ in range(HOPS_PER_CUT):
            passed = passes.join(ranks, "id").select(F.col("dst_id").alias("id"), (F.col("arrived") * F.col("share")).alias("new"))
            both = ranks.select("id", "total", F.lit(0.0).alias("new")).unionByName(passed.withColumn("total", F.lit(0.0)))
            ranks = both.groupBy("id").agg((F.sum("total") + F.sum("new")).alias("total"), F.sum("new").alias("arrived"))
        ranks = cut_lineage(ranks)
    everything = ranks.agg(F.sum("total")).first()[0] or 1.0
    return ranks.select("id", (F.col("total") / everything).alias("influence"))


def followed_together(follows: DataFrame, most: int) -> DataFrame:
    """For each node the ``most`` others that share most followers with it, ties
    by smaller id: ``(id, place, other_id, shared)``.

    ``follows`` are distinct pairs (:func:`links`).  A follower of k nodes gives
    k * k / 2 pairs.  They are counted before the shuffle, and the nodes of one
    follower are dealt to groups of at most about ``PAIRED_AT_ONCE``; pairs of
    groups are joined by a key of their own, so a follower of very many nodes is
    spread over as many tasks as its pairs need."""
    sizes = follows.groupBy("src_id").agg(F.ceil(F.count("*") / PAIRED_AT_ONCE).alias("groups"))
    dealt = cut_lineage(follows.join(sizes, "src_id").withColumn("group", F.pmod(F.xxhash64("dst_id"), F.col("groups"))))
    others = F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)
    left = dealt.select("src_id", F.col("group").alias("a_group"), F.explode(others).alias("b_group"), F.col("dst_id").alias("a"))
    right = dealt.select("src_id", F.explode(others).alias("a_group"), F.col("group").alias("b_group"), F.col("dst_id").alias("b"))
    pairs = left.join(right, ["src_id", "a_group", "b_group"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    pairs = cut_lineage(pairs)
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("other_id"), "shared").unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("other_id"), "shared")
    )
    # rows beyond the first few of a node are dropped before the shuffle
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("shared"), "other_id"))
    return both.withColumn("place", place).where(F.col("place") <= most).select("id", "place", "other_id", "shared")
