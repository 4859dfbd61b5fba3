"""Running sums along groups that may be too long for one task.

Rows are dealt to parts by ranges of group and order, so a long group covers
several parts.  Sums run within each part; what earlier parts hold of the same
group is added from a table with at most one row for each boundary between
parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.session import cut_lineage


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def in_parts(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` dealt to ranges of (``group``, ``order``), with columns ``_part``
    and ``_row`` (which orders rows that tie), written to the shared folder.

    ``df`` is read twice, so it should be a stored table."""
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    ranged = numbered.repartitionByRange(*_ascending([group, *order, "_row"]))
    return cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))


def running_sums(parts: DataFrame, group: str, order: Sequence[str], **values: Column) -> DataFrame:
    """Add, for each name, the sum of its value over the rows of the same group
    up to this one.  ``parts`` comes from :func:`in_parts` with the same
    ``group`` and ``order``; values are never NULL and ``group`` is NULL for no
    row (wrap a nullable column in a struct)."""
    so_far = Window.partitionBy("_part", group).orderBy(*_ascending([*order, "_row"])).rowsBetween(Window.unboundedPreceding, 0)
    within = parts.withColumns({name: F.sum(value).over(so_far) for name, value in values.items()})
    totals = parts.groupBy("_part", group).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "_part",
        group,
        F.struct(*[F.sum(name).over(earlier).alias(name) for name in values]).alias("_before"),
    ).where(F.col("_before")[next(iter(values))].isNotNull())
    # one row for each part that continues a group, so never more than parts
    joined = within.join(F.broadcast(before), ["_part", group], "left")
    for name in values:
        joined = joined.withColumn(name, F.col(name) + F.coalesce(F.col("_before")[name], F.lit(0)))
    return joined.drop("_before")
