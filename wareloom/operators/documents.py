"""Document-collection operations on DataFrames of nested rows.

A collection is a DataFrame whose rows are documents (struct and array
columns).  Predicates are Column expressions; edits return the new
collection.  "First match" edits pick the matching document with the
smallest id, found by a global ``min`` (one value), so they stay
deterministic on any number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find(docs: DataFrame, predicate: Column) -> DataFrame:
    """Whole documents matching ``predicate``."""
    return docs.filter(predicate)


def array_has(path: str, value) -> Column:
    """Array equality as containment: ``path`` holds an element == value."""
    return F.coalesce(F.array_contains(F.col(path), value), F.lit(False))


def array_has_field(path: str, field: str, value) -> Column:
    """Some struct element of the array at ``path`` has ``field == value``."""
    return F.coalesce(F.exists(F.col(path), lambda x: x[field] == F.lit(value)), F.lit(False))


def _first_match(docs: DataFrame, predicate: Column, id_col: str) -> DataFrame:
    """One row (or none) holding the smallest id among matches."""
    return (
        docs.filter(predicate)
        .agg(F.min(id_col).alias("_target"))
        .filter(F.col("_target").isNotNull())
    )


def delete_one(docs: DataFrame, predicate: Column, id_col: str) -> DataFrame:
    """Remove the matching document with the smallest id, if any."""
    target = _first_match(docs, predicate, id_col)
    # a single-row table: broadcast by construction
    return docs.join(F.broadcast(target), docs[id_col] == target["_target"], "left_anti")


def _set_path(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Replace the (possibly nested) field at ``path``."""
    parts = path.split(".")
    if len(parts) == 1:
        return df.withColumn(path, value)
    top = parts[0]
    return df.withColumn(top, F.col(top).withField(".".join(parts[1:]), value))


def _get_path(path: str) -> Column:
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def update_one(
    docs: DataFrame, predicate: Column, assignments: Mapping[str, Column], id_col: str
) -> DataFrame:
    """``$set`` the fields in ``assignments`` on the matching document with
    the smallest id; other documents and fields are unchanged."""
    target = _first_match(docs, predicate, id_col).withColumn("_hit", F.lit(True))
    cols = docs.columns
    j = docs.join(F.broadcast(target), docs[id_col] == target["_target"], "left")
    hit = F.col("_hit").isNotNull()
    for path, value in assignments.items():
        j = _set_path(j, path, F.when(hit, value).otherwise(_get_path(path)))
    return j.select(*cols)


def update_elements(
    docs: DataFrame, predicate: Column, array_path: str, match, value
) -> DataFrame:
    """In every matching document replace each element of the array at
    ``array_path`` equal to ``match`` by ``value``, keeping order."""
    arr = _get_path(array_path)
    replaced = F.transform(arr, lambda x: F.when(x == F.lit(match), F.lit(value)).otherwise(x))
    out = _set_path(docs, array_path, F.when(F.coalesce(predicate, F.lit(False)), replaced).otherwise(arr))
    return out.select(*docs.columns)


def group_count(docs: DataFrame, by: str, count_name: str = "count") -> DataFrame:
    """Documents per value of ``by`` (NULL is its own group)."""
    return docs.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))


def nest_children(
    links: DataFrame,
    parent_key: str,
    order_key: str,
    element: Column,
    name: str,
) -> DataFrame:
    """Per parent, the array of ``element`` ordered by ``order_key``.

    Children are aggregated before any join to the parent, so a parent
    without children gets no all-NULL element; callers left-join the result
    and turn a missing array into ``[]``.
    """
    packed = links.select(parent_key, F.struct(F.col(order_key).alias("_o"), element.alias("_e")).alias("_x"))
    return packed.groupBy(parent_key).agg(
        F.transform(F.array_sort(F.collect_list("_x")), lambda x: x["_e"]).alias(name)
    )


def compare_fields(found: DataFrame, wanted: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Compare two collections field by field.

    ``fields`` are paths; one into an array gives the list of its values.  One row
    per field: ``documents`` of ``found``, ``nulls`` among them, and keys that are
    ``different``: their values differ (NULL equals only NULL) or one side lacks
    the document.  ``key`` is unique on both sides."""
    values = lambda df, side: df.select(key, F.struct(*[F.col(f).alias(f"f{i}") for i, f in enumerate(fields)]).alias(side))
    both = values(found, "found").join(values(wanted, "wanted"), key, "full")
    there = F.col("found").isNotNull()
    missing = F.col("found").isNull() | F.col("wanted").isNull()
    counts = []
    for i, field in enumerate(fields):
        a, b = F.col("found")[f"f{i}"], F.col("wanted")[f"f{i}"]
        counts.append(
            F.struct(
                F.lit(field).alias("field"),
                F.count_if(there).alias("documents"),
                F.count_if(there & a.isNull()).alias("nulls"),
                F.count_if(missing | ~a.eqNullSafe(b)).alias("different"),
            )
        )
    return both.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
