"""A Merkle manifest of a dataset: one digest for all rows, and for each row a
short proof that it belongs.

Rows of a group are leaves in order.  Every eight neighbours become the digest
of their joined digests, level by level, until one is left for the group; the
digests of the groups go on in the same way to the root.  A level is kept as one
string of fixed-width hexadecimal digests per block of 512 nodes, so parents and
siblings are plain substrings.  The digest of a block is a node of the next,
512 times smaller table, and so on.  Rows never meet in one task in larger
numbers than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.ordering import in_parts, running_sums
from wareloom.session import cut_lineage

BRANCH = 8
#: Levels that a block spans, and so its nodes.
DEPTH = 3
BLOCK = BRANCH**DEPTH
#: Characters of a digest.
WIDTH = 64


def digest_of_fields(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and
    its value, or as ``-`` when NULL, so that no two rows read alike."""
    written = [f.cast("string") for f in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]), 256
    )


def _digests(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level string from digest ``start`` on, fewer at
    its end."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), (count * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    last = F.floor((F.octet_length(level) - 1) / (BRANCH * WIDTH))
    runs = F.sequence(F.lit(0).cast("long"), last)
    return F.array_join(F.transform(runs, lambda r: F.sha2(_digests(level, r * BRANCH, F.lit(BRANCH)), 256)), "")


def _siblings(levels: Sequence[Column], place: Column) -> Column:
    """What stands left and right of a node in its run, for every level of its
    block that has parents."""
    steps = []
    for k, (level, parents) in enumerate(zip(levels, levels[1:])):
        node = F.shiftright(place, 3 * k)
        first = node - node % BRANCH
        steps.append(
            F.when(
                parents.isNotNull(),
                F.struct(
                    _digests(level, first, node - first).alias("left"),
                    _digests(level, node + 1, first + (BRANCH - 1) - node).alias("right"),
                ),
            )
        )
    return F.array_compact(F.array(*steps))


class Forest:
    """The trees over ``nodes``: rows of (``group``, ``place`` from 0, ``digest``,
    ``kept``).  ``tops`` has ``digest`` for each group."""

    def __init__(self, nodes: DataFrame):
        sizes = nodes.groupBy("group").agg(F.count("*").alias("size"))
        largest = sizes.agg(F.max("size")).first()[0] or 1
        self.stages = []
        while True:
            blocks = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block")).agg(
                F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("nodes")
            )
            blocks = blocks.join(sizes, "group").withColumn("level0", F.array_join("nodes.digest", ""))
            for k in range(DEPTH):
                # a group of one node is finished, and a group of one block ends at one digest
                more = F.col("size") > BRANCH**k
                blocks = blocks.withColumn(f"level{k + 1}", F.when(more, _parents(F.col(f"level{k}"))))
            levels = [F.col(f"level{k}") for k in range(DEPTH + 1)]
            blocks = cut_lineage(
                blocks.select("group", "block", F.col("nodes.kept").alias("kept"), *levels, F.coalesce(*levels[::-1]).alias("top"))
            )
            self.stages.append(blocks)
            if largest <= BLOCK:
                break
            largest = -(-largest // BLOCK)
            sizes = sizes.select("group", F.ceil(F.col("size") / BLOCK).alias("size"))
            nodes = blocks.select("group", F.col("block").alias("place"), F.col("top").alias("digest"), F.lit(None).alias("kept"))
        self.tops = self.stages[-1].select("group", F.col("top").alias("digest"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """Every leaf with ``digest``, ``kept`` and ``path``, its siblings up to
        the root; ``above`` has the rest of the path from each group's top and
        whatever else (``about``) its leaves shall carry."""
        above = above.withColumn("block", F.lit(0).cast("long"))
        for blocks in reversed(self.stages):
            levels = [F.col(f"level{k}") for k in range(DEPTH + 1)]
            at = F.sequence(F.lit(0), F.size("kept") - 1)
            node = lambda i: F.struct(
                i.alias("at"),
                F.get("kept", i).alias("kept"),
                _digests(F.col("level0"), i, F.lit(1)).alias("digest"),
                F.concat(_siblings(levels, i), F.col("path")).alias("path"),
            )
            above = (
                blocks.join(above, ["group", "block"])
                .select("group", "block", "about", F.explode(F.transform(at, node)).alias("node"))
                .select("group", "about", (F.col("block") * BLOCK + F.col("node.at")).alias("block"), "node.kept", "node.digest", "node.path")
            )
            leaves, above = above, above.drop("kept", "digest")
        return leaves.drop("block")


def _placed(leaves: DataFrame, order: Sequence[str], kept: Column) -> DataFrame:
    parts = in_parts(leaves, "group", [*order, "digest"])
    placed = running_sums(parts, "group", [*order, "digest"], place=F.lit(1).cast("long"))
    return placed.select("group", (F.col("place") - 1).alias("place"), "digest", kept.alias("kept"))


def manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` as struct ``row``, with ``group_root``, ``root``
    and ``path``: for each level up to the root the digests ``left`` and
    ``right`` of it in its run.

    Leaves stand by ``order`` in their group and groups by ``group``, NULL first
    and strings by bytes; rows that tie stand by digest, and repeated rows are
    leaves of their own.  An empty table gives no rows.  Column names of the rows
    are free, as they stay within the struct."""
    rows = leaves.select(
        F.struct(F.col(f"`{group}`").alias("value")).alias("group"),
        F.col(f"`{order}`").alias("order"),
        F.col(f"`{digest}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
    )
    trees = Forest(_placed(cut_lineage(rows), ["order"], F.col("row")))
    everything = F.struct(F.lit(0).alias("value"))
    groups = trees.tops.select(everything.alias("group"), F.col("group").alias("order"), "digest")
    top = Forest(_placed(cut_lineage(groups), ["order"], F.col("order")))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    subroots = top.proofs(top.tops.select("group", F.col("digest").alias("about"), no_path.alias("path")))
    above = subroots.select(
        F.col("kept").alias("group"), F.struct(F.col("digest").alias("group_root"), F.col("about").alias("root")).alias("about"), "path"
    )
    return trees.proofs(above).select(F.col("kept").alias("row"), "about.group_root", "about.root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
