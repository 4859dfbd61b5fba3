"""Streams: restart from a checkpoint, replayed micro-batches, and equality
with the batch jobs.  Check-in and order rows are made up for the tests."""

import datetime as dt
import glob
import tempfile
from decimal import Decimal as M

from pyspark.sql import functions as F

from tests.test_visits import MEMBERS, ROWS, SCHEMA
from wareloom.plans import visit_store as VS
from wareloom.plans import visits as V
from wareloom.session import checkpoint_root
from wareloom.streaming import orders as SO
from wareloom.streaming import visits as SV

MEMBER_SCHEMA = "member_id bigint, personal_code string, last_name string, first_name string"


def _visits(df):
    return sorted(tuple(r) for r in df.drop("visit_id", "batch_day").collect())


def _ids(df):
    return sorted(r["v_id"] for r in df.collect())


def _one_pass(spark, members):
    staged = V.stage(spark.createDataFrame(ROWS, SCHEMA))
    empty = V.empty_state(spark, staged.drop("batch_day"))
    return V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)


def _assert_equal(spark, store, expected):
    raw_schema = spark.createDataFrame([], SCHEMA).schema
    facts = VS.stored_facts(spark, store)
    assert _visits(facts) == _visits(expected.fact)
    assert facts.select("visit_id").distinct().count() == facts.count()
    assert sorted(map(tuple, VS.stored_dates(spark, store).collect())) == sorted(map(tuple, expected.dates.collect()))
    assert _ids(VS.stored_staging(spark, store, raw_schema)) == _ids(expected.staging)


def test_visit_stream_cut_inside_days(spark):
    members = spark.createDataFrame(MEMBERS, MEMBER_SCHEMA)
    root = tempfile.mkdtemp(prefix="vstream-")
    landing, store = root + "/landing", root + "/store"
    rows = sorted(ROWS, key=lambda r: (r[-1].date(), r[0]))
    # three rows land at a time, so days are split and share micro-batches; the
    # job stops after each and restarts from its checkpoint
    for at in range(0, len(rows), 3):
        spark.createDataFrame(rows[at : at + 3], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if at % 2:
            SV.start_visit_stream(spark, landing, SCHEMA, members, store, root + "/ckpt").awaitTermination()
    SV.start_visit_stream(spark, landing, SCHEMA, members, store, root + "/ckpt").awaitTermination()
    SV.close_input(spark, SCHEMA, members, store)
    _assert_equal(spark, store, _one_pass(spark, members))


def test_repeated_delivery_changes_nothing(spark):
    members = spark.createDataFrame(MEMBERS, MEMBER_SCHEMA)
    store = tempfile.mkdtemp(prefix="visits-") + "/store"
    days = sorted({r[-1].date() for r in ROWS})

    def deliver(*wanted, **options):
        rows = spark.createDataFrame([r for r in ROWS if r[-1].date() in wanted], SCHEMA)
        VS.take_delivery(spark, rows, members, store, **options)

    deliver(*days[:2])
    deliver(*days[:2])
    deliver(*days[1:], key="second")
    expected = _one_pass(spark, members)
    _assert_equal(spark, store, expected)
    deliver(*days)
    deliver(*days, key="second")
    _assert_equal(spark, store, expected)
    added = VS.facts_added_by(spark, store, "second")
    assert 0 < added.count() < expected.fact.count()


def test_delivery_writes_only_what_is_new(spark):
    members = spark.createDataFrame(MEMBERS, MEMBER_SCHEMA)
    store = tempfile.mkdtemp(prefix="visits-") + "/store"
    left = len(glob.glob(checkpoint_root(spark) + "/wareloom/runs/cut-*"))
    for n in range(4):
        # one made-up visit a month
        day = dt.date(2024, n + 1, 5)
        row = (n, day, "TS-001", "P1", "Lind Ava", "9:00", "10:00", 0, dt.datetime(2024, n + 1, 5, 12))
        VS.take_delivery(spark, spark.createDataFrame([row], SCHEMA), members, store, key=f"month-{n}")
        assert VS.facts_added_by(spark, store, f"month-{n}").count() == 1
    assert spark.read.parquet(store + "/fact").count() == 4
    assert len(glob.glob(checkpoint_root(spark) + "/wareloom/runs/cut-*")) == left


T = dt.datetime
ORDERS = [
    ("O1", "a@x", T(2024, 1, 1), "placed", "card", M("1.00"), None, None, T(2024, 1, 1, 9)),
    ("O1", "a@x", T(2024, 1, 1), "shipped", "card", M("1.00"), None, None, T(2024, 1, 3, 9)),  # re-sent
    ("O2", "a@x", T(2024, 1, 2), "refunded", "card", M("1.00"), None, None, T(2024, 1, 2, 9)),  # bad status
    ("O3", "zz@x", T(2024, 1, 2), "placed", "cash", M("1.00"), None, None, T(2024, 1, 2, 9)),  # unknown
    ("O4", "a@x", T(2024, 1, 2), "placed", "cash", M("2.00"), "X", "Y", T(2024, 1, 2, 8)),
    ("O4", "a@x", T(2024, 1, 2), "delivered", "cash", M("2.00"), "X", "Y", T(2024, 1, 2, 7)),  # earlier same day
]


def test_order_stream(spark):
    customers = spark.createDataFrame([("a@x",)], "email string")
    root = tempfile.mkdtemp(prefix="ostream-")
    landing, store = root + "/landing", root + "/store"
    # one row lands at a time, so the two rows of O4 come in two micro-batches,
    # the later one first
    for row in sorted(ORDERS, key=lambda r: (r[-1].date(), -r[-1].hour)):
        spark.createDataFrame([row], SO.ORDER_SCHEMA).write.mode("append").parquet(landing)
        SO.start_order_stream(spark, landing, customers, store, root + "/ckpt").awaitTermination()
    SO.close_input(spark, customers, store)
    # a micro-batch delivered again is skipped
    again = spark.createDataFrame(ORDERS, SO.ORDER_SCHEMA)
    SO.take_orders(spark, again, customers, store, key="batch-0", day_complete=False)
    got = {r["order_code"]: r["status"] for r in SO.stored_orders(spark, store).collect()}
    assert got == {"O1": "placed", "O4": "delivered"}
    day = dt.date(2024, 1, 2)
    assert sorted(map(tuple, SO.rejected_orders(spark, store).collect())) == [("O2", "domain", day), ("O3", "reference", day)]
