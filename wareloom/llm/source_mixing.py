"""Mixing the sources of a corpus to target weights.

Sizes are summed per source, each source gets a share of the wanted total by
its weight, and the ratio of share to size is its repetition rate.  Every
document is then taken ``floor(rate)`` times, and once more by a hash-seeded
Bernoulli draw whose probability is the fraction.  All of it is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.operators.loading import assign_keys
from wareloom.session import cut_lineage

#: Seeds tried for the draws of a source; the one whose total comes nearest to
#: the target is used, which takes out most of the draw's variance.
SEEDS = 32


def share_out(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of (``size``, ``weight``): ``total`` shared by
    weight, no target above ``max_repeats * size``, the excess shared again
    by weight among the others until none is above.

    The driver only sees one row of sums for each round.  A round that caps
    no further source is the last, so there are at most as many rounds as
    sources, and in practice a handful."""
    cap = F.col("size") * F.lit(float(max_repeats))
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(per_weight) >= cap if capped >= 0 else F.lit(False)
        row = sources.agg(
            F.sum(F.when(full, 1).otherwise(0)).alias("n"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double"))).alias("open"),
        ).first()
        if (row.n or 0) == capped or not row.open:
            break
        capped = row.n
        per_weight = max(0.0, total - row.held) / row.open
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)))


def ordered_weights(sources: DataFrame, source: str, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: ``weights`` dealt in turn to the sources in code-point
    order, a NULL source last."""
    keyed = assign_keys(
        sources.withColumn("_null", F.col(source).isNull().cast("int")), ["_null", source], "_place"
    )
    turn = (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")
    return keyed.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop(
        "_null", "_place"
    )


def _draw(seed: Column | int, key: Column) -> Column:
    """A number in [0, 1) from a seed and a key."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, key), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often to take each document: (``key``, ``size``, ``source_size``,
    ``target``, ``copies``), one row per row of ``docs``.

    ``size`` is an expression over ``docs`` and counts as 0 when NULL.
    ``share`` times the sum of all sizes is shared out by :func:`share_out`.
    A NULL source is a source of its own.  Documents of size 0 and repeated
    rows are drawn like any other; rows with equal keys are drawn alike.
    The same input gives the same copies however it is partitioned.
    """
    sized = cut_lineage(
        docs.select(
            F.col(key).alias("id"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
        )
    )
    sums = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("size")))
    total = sums.agg(F.sum("size")).first()[0] or 0
    targets = share_out(ordered_weights(sums, "source", weights), total * share, max_repeats)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    targets = targets.select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", rate.alias("rate")
    ).withColumn("part", F.col("rate") - F.floor("rate"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    joined = sized.join(targets, same)
    # one pass sums what each seed would take
    sums_by_seed = joined.groupBy("_source").agg(
        F.first("target").alias("_target"),
        F.array(
            *[
                F.sum(F.col("size") * (F.floor("rate") + (_draw(s, F.col("id")) < F.col("part")).cast("long")))
                for s in range(SEEDS)
            ]
        ).alias("_taken"),
    )
    nearest = F.array_min(
        F.transform("_taken", lambda x, i: F.struct(F.abs(x - F.col("_target")).alias("off"), i.alias("seed")))
    )["seed"]
    targets = targets.join(
        sums_by_seed.select(F.col("_source").alias("_s"), nearest.alias("seed")),
        F.col("_source").eqNullSafe(F.col("_s")),
    )
    copies = F.floor("rate") + (_draw(F.col("seed"), F.col("id")) < F.col("part")).cast("long")
    return sized.join(targets, same).select(
        F.col("id").alias(key), F.col("size"), "source_size", "target", copies.cast("long").alias("copies")
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`plan_mix` takes it.

    Rows with equal keys must be equal copies or share one fate: they are
    repeated alike.  Rows without a key are left out."""
    plan = plan_mix(docs, size, weights, share, max_repeats, key, source)
    plan = plan.where("copies > 0").groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    repeated = rows.join(plan, F.col("_doc")[key] == F.col("_key")).select(
        "_doc", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
    )
    return repeated.select("_doc.*")
