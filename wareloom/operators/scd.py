"""Type 2 slowly changing dimensions: merge snapshots, look up as of a date.

The merge is one set operation per run, not a row loop: every email's stored
current version and its new snapshot rows are lined up by date in a window per
key, a row that changes a tracked attribute (null-safe) opens a version, and each
version closes the day before the next one opens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.operators.loading import assign_keys, max_key
from wareloom.session import cut_lineage


def scd2_merge(
    dim: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    carried: Sequence[str],
    snapshot_date: str,
    first_valid_from: str,
    surrogate: str,
    opened: str | None = None,
) -> DataFrame:
    """Apply snapshot rows to a type 2 dimension.

    ``dim`` holds versions with ``surrogate, key, *carried, *tracked,
    valid_from, valid_to, is_current``; ``snapshots`` holds one row per
    ``(key, snapshot_date)`` with the same attributes and
    ``first_valid_from`` (a date or timestamp).  Snapshots are applied in
    date order:

    * a key without a current version opens one valid from
      ``first_valid_from``;
    * a row whose tracked attributes differ from the current version (NULL
      equals only NULL) closes it the day before and opens a version from the
      snapshot date;
    * otherwise nothing happens, so changes to ``carried`` attributes alone
      are ignored, and keys absent from the snapshots are untouched.

    A change dated on or before the valid_from of the version it replaces
    fails the job.  New versions are numbered above the stored maximum in
    order of (snapshot date at opening, key).  Returns the whole new
    dimension.  ``opened`` names a further column of ``dim`` for the date of the
    snapshot that opened a version, which differs from its valid_from for the
    first version of a key.
    """
    attrs = list(carried) + list(tracked)
    version_cols = [surrogate, key, *attrs, "valid_from", "valid_to", "is_current", *([opened] if opened else [])]
    on = opened or "_on"
    current = dim.filter(F.col("is_current")).select(
        key, *attrs, F.col("valid_from").alias("_d"), F.col("valid_from").alias("_first_vf"),
        F.col(opened or "valid_from").alias(on), F.col(surrogate).alias("_stored_key"),
    )
    fresh = _snapshot_rows(snapshots, key, attrs, snapshot_date, first_valid_from, on)
    versions = cut_lineage(_versions(current.unionByName(fresh), key, tracked))
    kept_old = dim.filter(~F.col("is_current")).select(*version_cols)
    updated = versions.where("_stored_key is not null").withColumn(surrogate, F.col("_stored_key"))
    keyed = assign_keys(versions.where("_stored_key is null"), [on, key], surrogate, max_key(dim, surrogate))
    return kept_old.unionByName(updated.select(*version_cols)).unionByName(keyed.select(*version_cols))


def scd2_history(
    snapshots: DataFrame,
    key: str,
    tracked: Sequence[str],
    carried: Sequence[str],
    snapshot_date: str,
    first_valid_from: str,
    opened: str,
) -> DataFrame:
    """The versions that :func:`scd2_merge` makes of all snapshots, not numbered yet."""
    attrs = list(carried) + list(tracked)
    rows = _snapshot_rows(snapshots, key, attrs, snapshot_date, first_valid_from, opened)
    return _versions(rows, key, tracked).select(key, *attrs, "valid_from", "valid_to", "is_current", opened)


def _snapshot_rows(snapshots: DataFrame, key: str, attrs: Sequence[str], snapshot_date: str, first_valid_from: str, on: str) -> DataFrame:
    day = F.col(snapshot_date).cast("date")
    return snapshots.where(day.isNotNull()).select(
        key, *attrs, day.alias("_d"), F.to_date(F.col(first_valid_from)).alias("_first_vf"), day.alias(on),
        F.lit(None).cast("long").alias("_stored_key"),
    )


def _versions(rows: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The versions that ``rows`` (snapshots at ``_d``, and stored current versions
    with their ``_stored_key``) open, with their validity.

    A key has at most one snapshot a day, so its rows fit into one window however
    often it was exported, and one shuffle by key serves all steps."""
    stored = F.col("_stored_key").isNotNull()
    # the stored current version comes first
    by_key = Window.partitionBy(key).orderBy((~stored).cast("int"), "_d")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_prev").isNull()
    same = reduce_and([F.col(c).eqNullSafe(F.col("_prev")[c]) for c in tracked])
    begins = F.when(first & ~stored, F.col("_first_vf")).otherwise(F.col("_d"))
    backdated = F.raise_error(F.lit("a change is dated on or before the valid_from of the version it replaces"))
    next_begin = F.lead("valid_from").over(by_key)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_prev", F.lag(F.struct(*tracked)).over(by_key))
        .withColumn("valid_from", F.when(stored | first | ~same, begins))
        .withColumn("_replaced", F.last("valid_from", ignorenulls=True).over(earlier))
        .where(stored | first | ~same)
        .withColumn("valid_from", F.when(~first & (F.col("_d") <= F.col("_replaced")), backdated.cast("date")).otherwise(F.col("valid_from")))
        # each version closes the day before the next one opens
        .withColumn("valid_to", F.date_sub(next_begin, 1))
        .withColumn("is_current", next_begin.isNull())
        .drop("_prev", "_replaced", "_first_vf", "_d")
    )


def keep_stored_keys(stored: DataFrame, history: DataFrame, key: str, surrogate: str, opened: str, last_key: int) -> DataFrame:
    """A newly computed type 2 ``history`` under the surrogates of ``stored``.

    A stored version gives its surrogate to the version that is now valid on the
    day of the snapshot that opened it (column ``opened``), so the surrogate goes
    on standing for the same attributes, also when an earlier snapshot turns up.
    Late snapshots can only split versions, never join them, so no two stored
    versions meet in one and every surrogate that facts may hold stays in use.
    Versions without one are numbered above ``last_key``, in order of (``opened``,
    ``key``).  Keys that ``history`` does not have keep their stored versions."""
    versions = history.drop(surrogate)
    if not last_key:
        return assign_keys(versions, [opened, key], surrogate).select(*stored.columns)
    # a key may be seen before the day it is valid from
    openings = stored.withColumn("_day", F.greatest(opened, "valid_from")).withColumn("_old", F.lit(True))
    lined_up = versions.select(
        F.lit(None).cast("long").alias(surrogate), "*", F.col("valid_from").alias("_day"), F.lit(False).alias("_old")
    ).unionByName(openings)
    by_day = Window.partitionBy(key).orderBy("_day", "_old")
    place = F.count_if(~F.col("_old")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    in_history = F.max(~F.col("_old")).over(Window.partitionBy(key))
    merged = cut_lineage(
        lined_up.withColumn("_place", place)
        .withColumn("_known", in_history)
        .withColumn(surrogate, F.when(F.col("_old") & ~F.col("_known"), F.col(surrogate)).otherwise(F.min(surrogate).over(Window.partitionBy(key, "_place"))))
        .where(~F.col("_old") | ~F.col("_known"))
        .select(*stored.columns)
    )
    numbered = assign_keys(merged.where(F.col(surrogate).isNull()).drop(surrogate), [opened, key], surrogate, last_key)
    return merged.where(F.col(surrogate).isNotNull()).unionByName(numbered.select(*stored.columns))


def with_previous(
    df: DataFrame, key: str, order_col: str, bucket_col: str, cols: Sequence[str]
) -> DataFrame:
    """Add ``_prev_<c>`` (the value of ``c`` on the previous row of the same
    key in ``order_col`` order) and ``_has_prev``.

    ``bucket_col`` cuts each key's sequence into ordered pieces (for example
    months of a date); windows run per (key, bucket), and the last row of
    each bucket is handed to the next bucket through a per-(key, bucket)
    summary, so no task holds all rows of one key.  ``order_col`` must be
    unique within a key and buckets must follow ``order_col`` order.
    """
    in_bucket = Window.partitionBy(key, bucket_col).orderBy(order_col)
    buckets = Window.partitionBy(key).orderBy(bucket_col)
    out = df.withColumn("_rn", F.row_number().over(in_bucket))
    for c in cols:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))
    last = df.groupBy(key, bucket_col).agg(F.max_by(F.struct(*cols), order_col).alias("_last"))
    prev = last.select(key, bucket_col, F.lag("_last").over(buckets).alias("_prev_last"))
    out = out.join(prev, [key, bucket_col])
    first = F.col("_rn") == 1
    for c in cols:
        out = out.withColumn(
            f"_prev_{c}", F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    out = out.withColumn("_has_prev", ~first | F.col("_prev_last").isNotNull())
    return out.drop("_rn", "_prev_last", *[f"_lag_{c}" for c in cols])


def reduce_and(conds):
    out = F.lit(True)
    for c in conds:
        out = out & F.coalesce(c, F.lit(False))
    return out


def as_of(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    date_col: str,
    prefix: str = "as_of_",
    columns: Sequence[str] = (),
    few_a_day: bool = False,
) -> DataFrame:
    """Attach the dimension version valid on each fact's date.

    Adds ``valid_from`` and ``columns`` of that version, with ``prefix`` before
    their names.  A fact without a key or date, or with no version valid on its
    date, keeps NULL columns.  The versions of one key must not overlap.

    The distinct days on which a key has facts are sorted together with its
    versions, and the last version opened is carried forward to each day.  So a
    key has at most one row a day in that sort however many facts it holds, no
    fact meets versions of other days, and facts find their version by key and
    day, which spreads those of a frequent key.  With ``few_a_day`` a key has few
    facts a day: they are sorted with the versions themselves and move only once.
    """
    attached = [prefix + c for c in ["valid_from", *columns]]
    opened = dim.select(
        F.col(key).alias("_k"),
        F.col("valid_from").alias("_day"),
        F.lit(False).alias("_asked"),
        F.struct(F.col("valid_to").alias("_vt"), *[F.col(c).alias(prefix + c) for c in ["valid_from", *columns]]).alias("_version"),
    )
    asking = (F.lit(True).alias("_asked"), F.lit(None).cast(opened.schema["_version"].dataType).alias("_version"))
    # a version counts from its first day on
    so_far = Window.partitionBy("_k").orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    is_valid = F.col("_version._vt").isNull() | (F.col("_day") <= F.col("_version._vt"))
    if few_a_day:
        rows = facts.select(F.col(key).alias("_k"), F.col(date_col).alias("_day"), *asking, F.struct(*facts.columns).alias("_fact"))
        known = F.col("_k").isNotNull() & F.col("_day").isNotNull() & is_valid
        return (
            opened.unionByName(rows, allowMissingColumns=True)
            .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
            .where("_asked")
            .select("_fact.*", *[F.when(known, F.col("_version")[c]).alias(c) for c in attached])
        )
    days = facts.select(F.col(key).alias("_k"), F.col(date_col).alias("_day")).dropna().distinct().select("_k", "_day", *asking)
    valid = (
        opened.unionByName(days)
        .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
        .where(F.col("_asked") & is_valid)
        .select("_k", "_day", *[F.col("_version")[c].alias(c) for c in attached])
    )
    return facts.join(valid, (facts[key] == valid["_k"]) & (facts[date_col] == valid["_day"]), "left").drop(valid["_k"], valid["_day"])
