"""Idempotent loading operators: first row per key, insert-if-absent,
append-new, surrogate keys, defaults, batches and row-count audits.

All of them are set operations (aggregates and anti-joins), so reruns on the
same input change nothing and the work spreads over the cluster by key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.session import cut_lineage


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def keep_first(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the smallest by ``order_by`` (ascending, NULLs first).

    Written as ``min(struct(order..., row...))`` per key, which Spark
    aggregates partially on the map side, so a key holding a large share of
    the rows is folded before the shuffle instead of sorted in one task.
    Rows tying on every order column tie on the whole row or are
    interchangeable; the smallest whole row wins, which keeps reruns stable.
    Each column is packed once, so a row takes little memory.

    Folding sorts what a task reads.  Where keys hardly repeat, pass
    ``df.repartition(key)``: rows are then sorted after they are dealt out, in
    parts whose size does not depend on the files.
    """
    keys = _cols(key)
    # a key is the same in all rows that are compared
    order = [c for c in order_by if not (isinstance(c, str) and c in keys)]
    places = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys and c not in places]
    if not order and not rest:
        return df.select(*df.columns).distinct()
    packed = F.struct(
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in rest] or [F.lit(0)]).alias("_row"),
    )

    def unpacked(c: str) -> Column:
        if c in keys:
            return F.col(c)
        return (F.col("_first")[places[c]] if c in places else F.col("_first._row")[c]).alias(c)

    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*map(unpacked, df.columns))


def keep_first_of_repeated(
    df: DataFrame, key: str, order_by: Sequence[str | Column], freeze: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """:func:`keep_first` for a stored table whose ``key`` is never null and
    hardly repeats: only the keys and the rows of repeated ones are dealt out.

    ``freeze`` materializes the repeated keys."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    repeated = broadcast_small(freeze(repeated))
    first = keep_first(df.join(repeated, key, "left_semi"), key, order_by)
    return df.join(repeated, key, "left_anti").select(*df.columns).unionByName(first)


def insert_if_absent(
    target: DataFrame,
    incoming: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """New rows for ``ON CONFLICT DO NOTHING``: stored rows win, and one row
    per new key is kept (the first by ``order_by``).  Returns only the rows
    to add; callers append them to the stored table."""
    keys = _cols(key)
    fresh = keep_first(incoming.join(target.select(*keys), keys, "left_anti"), keys, order_by)
    return fresh.select(*target.columns)


def append_new(target: DataFrame, incoming: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored.  Repeats inside the
    incoming batch all stay (unlike :func:`insert_if_absent`)."""
    keys = _cols(key)
    return incoming.join(target.select(*keys).distinct(), keys, "left_anti")


def assign_keys(
    new: DataFrame,
    order_by: Sequence[str],
    key_name: str,
    start_after: int = 0,
) -> DataFrame:
    """Number the rows of ``new`` as ``start_after + 1, + 2, ...`` in
    ascending ``order_by`` order (binary string order), distributed.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned by the order columns and sorted within each
    partition; the position inside a partition comes from
    ``monotonically_increasing_id`` (partition id in the high bits) and each
    partition's offset from a per-partition count, which is one row per
    partition and safe to broadcast.  The ranged rows are checkpointed first
    so both passes see the same partition assignment, also after an executor
    is lost.  ``order_by`` must identify rows uniquely.
    """
    ranged = (
        new.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a single-task window here is bounded by the
    # partition count, not by the data
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    keyed = ranged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.lit(start_after) + F.col("_offset") + F.col("_pos")).cast("long")
    )
    return keyed.drop("_mid", "_part", "_pos", "_offset")


def assign_key_ranges(
    new: DataFrame, order_by: str, size: str, first_key: str, start_after: int = 0
) -> DataFrame:
    """Give each row of ``new`` as many successive keys as its ``size`` says, in
    ascending ``order_by`` order above ``start_after``; ``first_key`` is the first.

    So the rows of a large table are numbered through a smaller one: with the
    number of lines of each order, a line finds its key within its order.
    Distributed like :func:`assign_keys`; ``order_by`` must be unique.
    """
    ranged = cut_lineage(new.repartitionByRange(order_by).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.sum(size).alias("_n"))
    # one row per partition, as in assign_keys
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy("_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_before", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(first_key, (F.lit(start_after + 1) + F.col("_offset") + F.col("_before")).cast("long"))
        .drop("_part", "_before", "_offset")
    )


# A table of few columns and so many rows takes some tens of MB on each executor.
SMALL_TABLE_ROWS = 500_000


def broadcast_small(df: DataFrame) -> DataFrame:
    """``df``, stored and of few columns, to be sent to all executors if it is small.

    A large table joined with it then stays where it is, also where one key has a
    large share of the rows.  Larger ones are joined as Spark decides."""
    return F.broadcast(df) if df.count() <= SMALL_TABLE_ROWS else df


def max_key(df: DataFrame, key_name: str) -> int:
    """Largest stored surrogate key, 0 for an empty table (one value)."""
    value = df.agg(F.max(key_name)).first()[0]
    return int(value) if value is not None else 0


def apply_defaults(
    batch: DataFrame,
    columns: Sequence[str],
    defaults: Mapping[str, object],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill the columns a batch omits with their defaults.

    Only columns missing from ``batch`` get the default; a column the batch
    names keeps its explicit NULLs (unlike ``fillna``).  The result has
    ``columns`` in order."""
    types = dict(types or {})
    out = []
    for c in columns:
        if c in batch.columns:
            out.append(F.col(c))
        elif c in defaults:
            lit = defaults[c] if isinstance(defaults[c], Column) else F.lit(defaults[c])
            out.append((lit.cast(types[c]) if c in types else lit).alias(c))
        else:
            out.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return batch.select(*out)


def append_batch(
    stored: DataFrame,
    batch: DataFrame,
    defaults: Mapping[str, object],
    id_col: str,
) -> DataFrame:
    """Stored rows plus a partial batch: omitted columns take their defaults
    and every batch row gets a new id above the stored maximum.  Stored ids
    never move.  New ids are unique but otherwise carry no order."""
    types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    filled = apply_defaults(batch, [c for c in stored.columns if c != id_col], defaults, types)
    top = max_key(stored, id_col)
    numbered = filled.withColumn(
        id_col, (F.lit(top) + F.monotonically_increasing_id() + 1).cast(types[id_col])
    )
    return stored.unionByName(numbered.select(*stored.columns))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "tbl", count_col: str = "rows") -> DataFrame:
    """One row per table: its name and row count (repeats counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Rows are compared in so many parts, by a hash of the row.
COMPARED_PARTS = 1024


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """``rows_first`` and ``rows_second`` of two states of a table, and in how many
    rows they differ (``rows_changed``): repeats count, and null equals null.

    Parts with the same number of rows and the same digests in both states are
    equal; only the rows of other parts are dealt out and compared in all columns."""
    columns = first.columns
    nulls = [F.col(c).isNull() for c in columns]
    both = first.withColumn("_run", F.lit(1)).unionByName(second.withColumn("_run", F.lit(2)))
    both = both.withColumn("_hash", F.xxhash64(*columns, *nulls))
    both = both.withColumn("_part", F.pmod("_hash", F.lit(COMPARED_PARTS)))
    states = []
    for n in (1, 2):
        digests = [F.sum(F.when(F.col("_run") == n, h.cast("decimal(38,0)"))) for h in (F.col("_hash"), F.xxhash64(*nulls, *reversed(columns)))]
        states.append(F.struct(F.count_if(F.col("_run") == n).alias("rows"), *[d.alias(f"d{i}") for i, d in enumerate(digests)]))
    parts = both.groupBy("_part").agg(states[0].alias("_one"), states[1].alias("_two"))
    unequal = F.broadcast(parts.where("not (_one <=> _two)").select("_part"))
    rows = both.join(unequal, "_part", "left_semi").groupBy(*columns)
    one, two = F.count_if(F.col("_run") == 1), F.count_if(F.col("_run") == 2)
    changed = rows.agg(F.abs(one - two).alias("_n")).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_changed"))
    total = lambda state: F.coalesce(F.sum(f"{state}.rows"), F.lit(0))
    return parts.agg(total("_one").alias("rows_first"), total("_two").alias("rows_second")).crossJoin(changed)
