"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``root``) for every linked node but the roots themselves;
    ``root`` is the smallest node reachable.

    Alternates two steps until the links form stars: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are.
    Minima are partial aggregates and the joins are plain equi-joins, so a
    node with a large share of all links is spread over tasks by adaptive
    execution.  Each round is written to the shared folder; the number of
    rounds grows with the logarithm of the longest chain.  NULL nodes and
    links of a node to itself are ignored.
    """
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        edges = (
            both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        edges = cut_lineage(edges)
        least = edges.groupBy("node").agg(F.min("root").alias("low"))
        tied = edges.join(least, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = cut_lineage(tied.union(least).distinct())
