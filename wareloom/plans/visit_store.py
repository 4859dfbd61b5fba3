"""Stored tables of the visit job, and how a delivery of check-ins changes them.

:func:`take_delivery` continues from what earlier deliveries stored and writes
only what is new: visit facts, calendar rows, staged check-ins that stay, ids
of stored check-ins that leave staging, and refused rows.  It compares the new
rows with the months of their visit dates and with the id ranges they fall in,
so its work follows the size of the delivery, not that of the history.

A check-in whose ``v_id`` was received before is skipped, also if it was purged
or refused since, so a repeated delivery changes nothing.  Staged rows of
unknown members are looked at again when a delivery has visits of their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareloom.plans import visits as V
from wareloom.plans.gyms import RULES, listed_gyms, with_rules
from wareloom.session import cut_lineage, work_tables
from wareloom.sources.deliveries import Deliveries

# Received ids are kept in folders of this many consecutive ids.
IDS_PER_FOLDER = 100_000_000

_IDS = "v_id bigint"
_FACTS = V.FACT_SCHEMA + ", batch_day date"


def _month(day: str):
    return F.year(day) * 100 + F.month(day)


def _id_range():
    return F.floor(F.col("v_id") / IDS_PER_FOLDER)


def _values(rows: DataFrame, part) -> list[int]:
    """Distinct parts of ``rows``: months or id ranges, so a short list."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def _staging(store: Deliveries, schema: StructType, months: list[int] | None = None) -> DataFrame:
    gone = store.read("purged", _IDS, months)
    return store.read("staging", schema, months).join(gone, "v_id", "left_anti")


def take_delivery(
    spark: SparkSession,
    raw: DataFrame,
    members: DataFrame,
    path: str,
    key: str | None = None,
    day_complete: bool = True,
    gyms: DataFrame | None = None,
) -> None:
    """Run the visit job on new check-ins, one batch per arrival day, on top of
    the tables below ``path``.

    With ``day_complete=False`` more rows of the newest arrival day may follow:
    that day is kept back until a later day arrives or a delivery is complete.
    Arrival days come in order; how they are cut into deliveries doesn't matter.
    A delivery with the ``key`` of a finished one is skipped.  ``gyms`` are the
    gyms' rules, by default those of the register.
    """
    store = Deliveries(spark, path, key)
    if store.is_finished:
        return
    with work_tables():
        raw = cut_lineage(raw.dropDuplicates(["v_id"]))
        received = store.read("received", _IDS, _values(raw, _id_range()))
        new = cut_lineage(raw.join(received, "v_id", "left_anti"))
        held = store.held(raw.schema)
        if new.isEmpty() and (held.isEmpty() or not day_complete):
            return
        waiting = held.unionByName(new)
        ready = waiting if day_complete else store.hold_newest_day(waiting, "arrived_at")
        last_id = _run(store, ready, members, listed_gyms(spark) if gyms is None else gyms)
        store.add("received", new.select("v_id"), _id_range())
        store.finish(last_id)


def _run(store: Deliveries, ready: DataFrame, members: DataFrame, gyms: DataFrame) -> int:
    """Run the batches of ``ready``, store what they add and return the largest
    visit id given out."""
    staged = V.stage(ready, gyms)
    kept = staged.drop(*RULES)
    months = _values(staged, _month("visit_date"))
    before = with_rules(_staging(store, kept.schema, months), gyms).withColumn("stored", F.lit(True))
    state = V.run_batches(
        staged.withColumn("stored", F.lit(False)),
        members,
        store.read("fact", _FACTS, months),
        before,
        store.read("dates", V.DATE_SCHEMA, months),
        store.last_id,
    )
    staying = F.col("left_batch").isNull()
    store.add("fact", state.added, _month("visit_date"))
    store.add("dates", state.added_dates, _month("date_key"))
    store.add("staging", state.history.where(staying & ~F.col("stored")).select(*kept.columns), _month("visit_date"))
    store.add("purged", state.history.where(~staying & F.col("stored")).select("v_id", "visit_date"), _month("visit_date"))
    store.add("rejects", V.quarantine(ready, gyms))
    return max(store.last_id, state.added.agg(F.max("visit_id")).first()[0] or 0)


def stored_facts(spark: SparkSession, path: str) -> DataFrame:
    """The visit fact after all deliveries."""
    return Deliveries(spark, path).read("fact", _FACTS).select(*V.FACT_COLUMNS)


def stored_dates(spark: SparkSession, path: str) -> DataFrame:
    """The calendar after all deliveries."""
    return Deliveries(spark, path).read("dates", V.DATE_SCHEMA)


def stored_staging(spark: SparkSession, path: str, raw_schema: StructType) -> DataFrame:
    """Check-ins still waiting or flagged; ``raw_schema`` is that of the feed."""
    staged = V.stage(spark.createDataFrame([], raw_schema)).drop(*RULES)
    return _staging(Deliveries(spark, path), staged.schema)


def facts_added_by(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Visit facts that the delivery named ``key`` added."""
    store = Deliveries(spark, path)
    attempts = [attempt for _, name, _, attempt in store.finished if name == key]
    return store.read("fact", _FACTS, attempts=attempts).select(*V.FACT_COLUMNS)
