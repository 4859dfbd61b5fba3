"""Photo network as a property graph, and the network's command script.

Nodes: ``User`` per user and ``Photo`` per photo.  Edges: ``POSTED``
(user -> photo, id = photo id), and from the activity log (id = activity
id) ``FOLLOWS`` (user -> followed user), ``LIKES`` (user -> photo, with
``dt``) and ``COMMENTED`` (user -> photo, with ``text`` and ``dt``).  Dates
are ``MM/dd/yyyy`` text; an invalid or missing date becomes NULL.  Edges
whose endpoint is not a node are dropped; self follows and repeats stay as
parallel edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators import graph as G
from wareloom.session import cut_lineage, fresh_path

# Parameters of the network's command script.
COMMENT_EDITOR = 6
COMMENT_TEXT = "Very good"
UNFOLLOWER = 1
FEED_USER = 7
LIKES_OF = 1
RECOMMEND_FOR = 6
RECOMMEND_USERS = (1, 6, 7)
FOLLOW_TARGET = 1

DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def parse_us_date(c):
    """``MM/dd/yyyy`` naming a real date, else NULL."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def build_graph(users: DataFrame, photos: DataFrame, activity: DataFrame) -> Graph:
    vertices = users.select(
        F.col("user_id").alias("id"),
        F.lit("User").alias("label"),
        F.col("user_name").alias("name"),
        F.lit(None).cast("string").alias("file"),
    ).unionByName(
        photos.select(
            F.col("photo_id").alias("id"),
            F.lit("Photo").alias("label"),
            F.lit(None).cast("string").alias("name"),
            F.col("photo_file").alias("file"),
        )
    )
    user_ids = users.select(F.col("user_id").alias("_uid"))
    photo_ids = photos.select(F.col("photo_id").alias("_pid"))

    posted = photos.select(
        F.lit("POSTED").alias("type"),
        F.col("photo_id").alias("edge_id"),
        F.col("user_id").alias("src_id"),
        F.lit("User").alias("src_label"),
        F.col("photo_id").alias("dst_id"),
        F.lit("Photo").alias("dst_label"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("date").alias("dt"),
    )
    kind = F.col("kind")
    acts = activity.filter(kind.isin("follow", "like", "comment")).select(
        F.when(kind == "follow", "FOLLOWS").when(kind == "like", "LIKES").otherwise("COMMENTED").alias("type"),
        F.col("activity_id").alias("edge_id"),
        F.col("user_id").alias("src_id"),
        F.lit("User").alias("src_label"),
        F.when(kind == "follow", F.col("target_user_id")).otherwise(F.col("photo_id")).alias("dst_id"),
        F.when(kind == "follow", "User").otherwise("Photo").alias("dst_label"),
        F.when(kind == "comment", F.col("comment_text")).alias("text"),
        F.when(kind != "follow", parse_us_date(F.col("dt"))).alias("dt"),
    )
    edges = posted.unionByName(acts)
    edges = edges.join(user_ids, edges["src_id"] == user_ids["_uid"], "left_semi")
    to_user = edges.filter(F.col("dst_label") == "User").join(
        user_ids, F.col("dst_id") == user_ids["_uid"], "left_semi"
    )
    to_photo = edges.filter(F.col("dst_label") == "Photo").join(
        photo_ids, F.col("dst_id") == photo_ids["_pid"], "left_semi"
    )
    return Graph(vertices=vertices, edges=to_user.unionByName(to_photo).select(*G.EDGE_COLUMNS))


def edit_comments(g: Graph, user: int = COMMENT_EDITOR, text: str = COMMENT_TEXT) -> Graph:
    return Graph(
        g.vertices, G.set_edge_property(g.edges, "COMMENTED", F.col("src_id") == user, "text", F.lit(text))
    )


def unfollow_all(g: Graph, user: int = UNFOLLOWER) -> Graph:
    return Graph(g.vertices, G.delete_edges(g.edges, "FOLLOWS", F.col("src_id") == user))


def feed(g: Graph, user: int = FEED_USER) -> DataFrame:
    """Photos posted by the users ``user`` follows; one row per path."""
    paths = G.two_hop(
        G.of_type(g.edges, "FOLLOWS").filter(F.col("src_id") == user), G.of_type(g.edges, "POSTED")
    )
    files = g.vertices.filter(F.col("label") == "Photo").select(
        F.col("id").alias("c"), F.col("file").alias("photo_file")
    )
    return paths.join(files, "c").select(
        F.col("c").alias("photo_id"), "photo_file", F.col("b").alias("poster_id")
    )


def like_counts(g: Graph) -> DataFrame:
    """Per user: paths user -POSTED-> photo <-LIKES- liker (0 when none)."""
    posted = G.of_type(g.edges, "POSTED").select(F.col("src_id").alias("user_id"), F.col("dst_id").alias("_photo"))
    likes = G.of_type(g.edges, "LIKES").select(F.col("dst_id").alias("_photo"))
    # likes are folded per photo first, so a much-liked photo is one row
    per_photo = likes.groupBy("_photo").agg(F.count(F.lit(1)).alias("_n"))
    per_user = posted.join(per_photo, "_photo").groupBy("user_id").agg(F.sum("_n").alias("like_count"))
    users = g.vertices.filter(F.col("label") == "User").select(F.col("id").alias("user_id"))
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce(F.col("like_count"), F.lit(0)).cast("long").alias("like_count")
    )


def recommendations(g: Graph, users: DataFrame) -> DataFrame:
    """``user_id, rec_user_id, rec_name`` for the users in ``users``."""
    recs = G.recommend(G.of_type(g.edges, "FOLLOWS"), users)
    names = g.vertices.filter(F.col("label") == "User").select(
        F.col("id").alias("rec"), F.col("name").alias("rec_name")
    )
    return recs.join(names, "rec").select(
        F.col("me").alias("user_id"), F.col("rec").alias("rec_user_id"), "rec_name"
    )


def fans_to_follow(g: Graph, target: int = FOLLOW_TARGET) -> DataFrame:
    """``(src_id, dst_id)``: users (other than ``target``) who liked a photo
    ``target`` posted, paired with ``target``."""
    photos = G.of_type(g.edges, "POSTED").filter(F.col("src_id") == target).select(F.col("dst_id").alias("_p"))
    likers = G.of_type(g.edges, "LIKES").join(photos, F.col("dst_id") == photos["_p"], "left_semi")
    return (
        likers.filter(F.col("src_id") != target)
        .select("src_id")
        .distinct()
        .withColumn("dst_id", F.lit(target).cast("long"))
    )


@dataclass
class ScriptResult:
    graph: Graph
    feed: DataFrame
    like_count: DataFrame
    recommended: DataFrame


def run_command_script(g: Graph) -> ScriptResult:
    """Edit comments, unfollow, then feed, like count and recommendations."""
    g = edit_comments(g)
    g = unfollow_all(g)
    spark = g.edges.sparkSession
    me = spark.createDataFrame([(RECOMMEND_FOR,)], "user_id bigint")
    likes = like_counts(g).filter(F.col("user_id") == LIKES_OF).select(F.col("like_count").alias("LikeCount"))
    recs = recommendations(g, me).select("rec_user_id", "rec_name").distinct()
    return ScriptResult(graph=g, feed=feed(g), like_count=likes, recommended=recs)


# ---------------------------------------------------------- ready-made jobs


def store_graph(g: Graph, path: str) -> None:
    """Write vertices, and edges split into folders by edge type."""
    g.vertices.write.mode("errorifexists").parquet(path + "/vertices")
    g.edges.write.mode("errorifexists").partitionBy("type").parquet(path + "/edges")


def read_graph(spark: SparkSession, path: str) -> Graph:
    edges = spark.read.parquet(path + "/edges").select(*G.EDGE_COLUMNS)
    return Graph(spark.read.parquet(path + "/vertices"), edges)


def load_graph(spark: SparkSession, folder: str) -> Graph:
    """The stored graph of the network tables in ``folder`` (built once)."""
    from wareloom.plans import layers

    return read_graph(spark, layers.photo_graph(spark, folder))


def write_graph(spark: SparkSession, g: Graph, name: str) -> Graph:
    """Write an edited graph below a fresh path and read it back."""
    path = fresh_path(spark, name)
    store_graph(g, path)
    return read_graph(spark, path)


def run_photo_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    g = load_graph(spark, folder)
    return g.edges.select("type", "edge_id", "src_id", "dst_id", "dst_label", "text", "dt")


def run_graph_create_edges(spark: SparkSession, folder: str) -> DataFrame:
    g = load_graph(spark, folder)
    top = g.edges.agg(F.coalesce(F.max("edge_id"), F.lit(0))).first()[0]
    new, edges = G.create_edges(g.edges, fans_to_follow(g), "FOLLOWS", "User", "User", int(top))
    write_graph(spark, Graph(g.vertices, edges), "photo-graph-followed")
    return new.select("src_id", "dst_id", "type")


def run_graph_set_property(spark: SparkSession, folder: str) -> DataFrame:
    g = edit_comments(load_graph(spark, folder))
    return G.of_type(g.edges, "COMMENTED").select("edge_id", "src_id", "dst_id", "text")


def run_graph_delete_edges(spark: SparkSession, folder: str) -> DataFrame:
    g = unfollow_all(load_graph(spark, folder))
    return G.of_type(g.edges, "FOLLOWS").select("edge_id", "src_id", "dst_id")


def run_graph_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed(load_graph(spark, folder))


def run_graph_like_count(spark: SparkSession, folder: str) -> DataFrame:
    return like_counts(load_graph(spark, folder))


def run_graph_recommend(spark: SparkSession, folder: str) -> DataFrame:
    me = spark.createDataFrame([(u,) for u in RECOMMEND_USERS], "user_id bigint")
    return recommendations(load_graph(spark, folder), me)


def run_photo_command_script(spark: SparkSession, folder: str) -> DataFrame:
    result = run_command_script(load_graph(spark, folder))
    write_graph(spark, result.graph, "photo-graph-script")
    return result.recommended


def run_user_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Followers and influence of every user."""
    g = load_graph(spark, folder)
    follows = cut_lineage(G.links(g.edges, "FOLLOWS"))
    users = g.vertices.where("label = 'User'").select("id")
    followers = follows.groupBy(F.col("dst_id").alias("id")).agg(F.count("*").alias("followers"))
    return (
        G.influence(users, follows)
        .join(followers, "id", "left")
        .select(F.col("id").alias("user_id"), F.coalesce("followers", F.lit(0).cast("long")).alias("followers"), "influence")
    )


def run_users_also_followed(spark: SparkSession, folder: str) -> DataFrame:
    """Ten users whom the followers of each user most often follow too."""
    g = load_graph(spark, folder)
    names = g.vertices.where("label = 'User'").select(F.col("id").alias("other_id"), F.col("name").alias("other_name"))
    found = G.followed_together(cut_lineage(G.links(g.edges, "FOLLOWS")), 10)
    return found.join(names, "other_id").select(
        F.col("id").alias("user_id"), "place", F.col("other_id").alias("other_user_id"), "other_name", F.col("shared").alias("shared_followers")
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_DT_SQL = (
    "CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END"
)
_USERS = "(SELECT user_id FROM net_users)"
_PHOTOS = "(SELECT photo_id FROM photos)"

EDGES_SQL = f"""
edges AS (
    SELECT 'POSTED' AS type, photo_id AS edge_id, user_id AS src_id, photo_id AS dst_id,
           'Photo' AS dst_label, CAST(NULL AS VARCHAR) AS text, CAST(NULL AS DATE) AS dt
    FROM photos WHERE user_id IN {_USERS}
    UNION ALL
    SELECT 'FOLLOWS', activity_id, user_id, target_user_id, 'User', NULL, NULL
    FROM net_activity WHERE kind = 'follow' AND user_id IN {_USERS} AND target_user_id IN {_USERS}
    UNION ALL
    SELECT 'LIKES', activity_id, user_id, photo_id, 'Photo', NULL, {_DT_SQL}
    FROM net_activity WHERE kind = 'like' AND user_id IN {_USERS} AND photo_id IN {_PHOTOS}
    UNION ALL
    SELECT 'COMMENTED', activity_id, user_id, photo_id, 'Photo', comment_text, {_DT_SQL}
    FROM net_activity WHERE kind = 'comment' AND user_id IN {_USERS} AND photo_id IN {_PHOTOS}
)
"""

GRAPH_EDGES_SQL = f"WITH {EDGES_SQL} SELECT type, edge_id, src_id, dst_id, dst_label, text, dt FROM edges"

EDITED_COMMENTS_SQL = f"""
WITH {EDGES_SQL}
SELECT edge_id, src_id, dst_id,
       CASE WHEN src_id = {COMMENT_EDITOR} THEN '{COMMENT_TEXT}' ELSE text END AS text
FROM edges WHERE type = 'COMMENTED'
"""

REMAINING_FOLLOWS_SQL = f"""
WITH {EDGES_SQL}
SELECT edge_id, src_id, dst_id FROM edges WHERE type = 'FOLLOWS' AND src_id <> {UNFOLLOWER}
"""

FEED_SQL = f"""
WITH {EDGES_SQL}
SELECT p.dst_id AS photo_id, ph.photo_file, f.dst_id AS poster_id
FROM edges f
JOIN edges p ON p.type = 'POSTED' AND p.src_id = f.dst_id
JOIN photos ph ON ph.photo_id = p.dst_id
WHERE f.type = 'FOLLOWS' AND f.src_id = {FEED_USER}
"""

LIKE_COUNTS_SQL = f"""
WITH {EDGES_SQL}
SELECT u.user_id, CAST(count(l.edge_id) AS BIGINT) AS like_count
FROM net_users u
LEFT JOIN edges p ON p.type = 'POSTED' AND p.src_id = u.user_id
LEFT JOIN edges l ON l.type = 'LIKES' AND l.dst_id = p.dst_id
GROUP BY u.user_id
"""


def _recommend_sql(users: str, follows_filter: str) -> str:
    return f"""
WITH {EDGES_SQL},
follows AS (SELECT src_id, dst_id FROM edges WHERE type = 'FOLLOWS' {follows_filter})
SELECT DISTINCT m.src_id AS user_id, r.dst_id AS rec_user_id, u.user_name AS rec_name
FROM follows m
JOIN follows pc ON pc.dst_id = m.dst_id
JOIN follows r ON r.src_id = pc.src_id
JOIN net_users u ON u.user_id = r.dst_id
WHERE m.src_id IN ({users}) AND pc.src_id <> m.src_id AND r.dst_id <> m.src_id
  AND NOT EXISTS (SELECT 1 FROM follows x WHERE x.src_id = m.src_id AND x.dst_id = r.dst_id)
"""


RECOMMENDATIONS_SQL = _recommend_sql(", ".join(str(u) for u in RECOMMEND_USERS), "")

SCRIPT_RECOMMENDATIONS_SQL = (
    "SELECT DISTINCT rec_user_id, rec_name FROM ("
    + _recommend_sql(str(RECOMMEND_FOR), f"AND src_id <> {UNFOLLOWER}")
    + ")"
)

NEW_FOLLOWS_SQL = f"""
WITH {EDGES_SQL}
SELECT DISTINCT l.src_id, CAST({FOLLOW_TARGET} AS BIGINT) AS dst_id, 'FOLLOWS' AS type
FROM edges l
JOIN edges p ON p.type = 'POSTED' AND p.dst_id = l.dst_id AND p.src_id = {FOLLOW_TARGET}
WHERE l.type = 'LIKES' AND l.src_id <> {FOLLOW_TARGET}
"""

ALSO_FOLLOWED_SQL = f"""
WITH {EDGES_SQL},
follows AS (SELECT DISTINCT src_id, dst_id FROM edges WHERE type = 'FOLLOWS' AND src_id <> dst_id),
shared AS (
    SELECT a.dst_id AS user_id, b.dst_id AS other_user_id, count(*) AS shared_followers
    FROM follows a JOIN follows b ON a.src_id = b.src_id AND a.dst_id <> b.dst_id
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_followers DESC, other_user_id) AS place
    FROM shared
)
SELECT p.user_id, p.place, other_user_id, u.user_name AS other_name, shared_followers
FROM placed p JOIN net_users u ON u.user_id = p.other_user_id
WHERE place <= 10
"""
