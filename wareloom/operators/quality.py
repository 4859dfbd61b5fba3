"""Table constraints as data-quality jobs.

Each check returns the offending rows (or key values) with the rule they
break, instead of aborting a write.  Row-level checks evaluate all of a
table's rules in one pass and explode the broken ones, so a row breaking two
rules gives two output rows and repeated input rows give repeated output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``broken`` is True on offending rows (NULL counts as passing)."""

    column: str
    broken: Column
    value: Column | None = None


def violations(
    df: DataFrame,
    table: str,
    row_key: Column,
    rules: Sequence[Rule],
    value_type: str | None = None,
) -> DataFrame:
    """``table_name, row_key, column_name[, value]`` per row and broken rule."""
    structs = []
    for r in rules:
        parts = [F.lit(r.column).alias("column_name")]
        if value_type is not None:
            v = r.value if r.value is not None else F.col(r.column)
            parts.append(v.cast(value_type).alias("value"))
        structs.append(F.when(F.coalesce(r.broken, F.lit(False)), F.struct(*parts)))
    hits = F.filter(F.array(*structs), lambda x: x.isNotNull())
    out = df.select(
        F.lit(table).alias("table_name"),
        row_key.cast("string").alias("row_key"),
        F.explode(hits).alias("_v"),
    )
    cols = ["table_name", "row_key", F.col("_v.column_name").alias("column_name")]
    if value_type is not None:
        cols.append(F.col("_v.value").alias("value"))
    return out.select(*cols)


def null_rules(cols: Sequence[str], when: dict[str, Column] | None = None) -> list[Rule]:
    """Required columns; ``when`` makes a column required only where its
    condition holds."""
    when = when or {}
    return [Rule(c, F.col(c).isNull() & when.get(c, F.lit(True))) for c in cols]


def range_rule(col: str, ok: Column, when: Column | None = None) -> Rule:
    cond = ~ok if when is None else (when & ~ok)
    return Rule(col, cond)


def domain_rule(col: str, allowed: Sequence[str]) -> Rule:
    """Exact membership; NULL passes."""
    return Rule(col, ~F.col(col).isin(*allowed))


def length_rule(col: str, max_chars: int) -> Rule:
    """At most ``max_chars`` Unicode characters; NULL passes."""
    return Rule(col, F.char_length(F.col(col)) > max_chars)


def duplicate_keys(df: DataFrame, table: str, key_cols: Sequence[str], label: Column | None = None) -> DataFrame:
    """Key values held by two or more rows; a NULL key part never collides.

    Counting is a partial aggregate, so a hot key is folded on the map side.
    """
    keyed = df.filter(
        F.lit(True) if not key_cols else _all_not_null(key_cols)
    )
    shown = label if label is not None else F.col(key_cols[0]).cast("string")
    return (
        keyed.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("key_value", shown)
        .select(F.lit(table).alias("table_name"), "key_value", "copies")
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def orphans(child: DataFrame, ref: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """``child, value, rows``: non-null reference values naming no parent.

    The child side is counted per value before the anti-join, so the
    shuffle carries one row per distinct value, not per child row.
    """
    per_value = (
        child.filter(F.col(ref).isNotNull())
        .groupBy(F.col(ref).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(parent_key).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return per_value.join(keys, "value", "left_anti").select(F.lit(name).alias("child"), "value", "rows")
