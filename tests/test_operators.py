"""Loading, key, quality and document operators on small hand-built rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wareloom.functions.numeric import div_round
from wareloom.functions.timeofday import clock_seconds
from wareloom.functions import calendar as cal
from wareloom.operators import documents as D
from wareloom.operators import loading as L
from wareloom.operators import quality as Q


def test_div_round_half_away_from_zero(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("2.00"), 3), (Decimal("0.00999"), 2), (Decimal("1"), 0)]
    df = spark.createDataFrame(rows, "n decimal(10,5), d long")
    got = [r[0] for r in df.select(div_round(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.67"), Decimal("0.00"), None]


def test_clock_and_calendar(spark):
    df = spark.createDataFrame([("9:05",), ("23:59",), ("24:00",), ("",), (None,), ("7:5",)], "t string")
    assert [r[0] for r in df.select(clock_seconds(F.col("t"))).collect()] == [32700, 86340, None, None, None, None]
    d = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    r = d.select(
        cal.date_key(F.col("d")), cal.day_name(F.col("d")), cal.month_name(F.col("d")),
        F.weekofyear("d"), cal.is_weekend(F.col("d")),
    ).first()
    assert tuple(r) == (20230101, "Sunday   ", "January  ", 52, True)


def test_keep_first_and_insert_if_absent(spark):
    stored = spark.createDataFrame([("A", 1, "old")], "k string, t int, v string")
    incoming = spark.createDataFrame(
        [("A", 0, "resent"), ("B", 5, "late"), ("B", 2, "early"), ("B", 2, "early"), (None, 1, "nul")],
        "k string, t int, v string",
    )
    new = L.insert_if_absent(stored, incoming, "k", ["t"])
    assert Counter(tuple(r) for r in new.collect()) == Counter([("B", 2, "early"), (None, 1, "nul")])


def test_append_new_keeps_batch_repeats(spark):
    stored = spark.createDataFrame([("o1", "x")], "o string, i string")
    incoming = spark.createDataFrame([("o1", "x"), ("o2", "y"), ("o2", "y")], "o string, i string")
    assert L.append_new(stored, incoming, ["o", "i"]).count() == 2


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_assign_keys_equals_rank(spark, parts):
    random.seed(parts)
    codes = list({f"K{random.randint(0, 10**6):07d}" for _ in range(500)}) + ["Ä-key", "a", "B"]
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(parts)
    keyed = L.assign_keys(df, ["code"], "key", 10)
    got = {r["code"]: r["key"] for r in keyed.collect()}
    expected = {c: 10 + i + 1 for i, c in enumerate(sorted(codes, key=lambda s: s.encode()))}
    assert got == expected


def test_apply_defaults_keeps_explicit_nulls(spark):
    batch = spark.createDataFrame([("p1", None), ("p2", "x")], "code string, name string")
    out = L.apply_defaults(batch, ["code", "name", "status"], {"status": "available", "name": "dflt"}, {"status": "string"})
    assert sorted(tuple(r) for r in out.collect()) == [("p1", None, "available"), ("p2", "x", "available")]


def test_append_batch_ids_above_stored(spark):
    stored = spark.createDataFrame([(7, "a", 1)], "v_id bigint, x string, flag int")
    batch = spark.createDataFrame([("b",), ("b",)], "x string")
    out = L.append_batch(stored, batch, {"flag": 0}, "v_id").collect()
    ids = sorted(r["v_id"] for r in out)
    assert ids[0] == 7 and len(set(ids)) == 3 and min(ids[1:]) > 7
    assert sorted(r["flag"] for r in out) == [0, 0, 1]


def test_quality_violations(spark):
    df = spark.createDataFrame(
        [("k1", None, -1), ("k1", None, -1), ("k2", "x", 3), ("k3", "M", None)], "k string, g string, n int"
    )
    v = Q.violations(df, "t", F.col("k"), Q.null_rules(["g", "n"]))
    assert sorted(tuple(r) for r in v.collect()) == sorted(
        [("t", "k1", "g"), ("t", "k1", "g"), ("t", "k3", "n")]
    )
    r = Q.violations(df, "t", F.col("k"), [Q.range_rule("n", F.col("n") >= 0)], "decimal(12,2)")
    assert [tuple(x)[3] for x in r.collect()] == [Decimal("-1.00")] * 2
    dup = Q.duplicate_keys(df, "t", ["k"])
    assert [tuple(x) for x in dup.collect()] == [("t", "k1", 2)]
    parent = spark.createDataFrame([("x",)], "g string")
    orphans = Q.orphans(df, "g", parent, "g", "t.g")
    assert [tuple(x) for x in orphans.collect()] == [("t.g", "M", 1)]


DOC_SCHEMA = (
    "id bigint, hotel string, room struct<facilities:array<string>>, "
    "guest struct<name:string>, guests array<struct<name:string>>, notes string"
)


def _docs(spark):
    rows = [
        (3, "H", (["TV", "desk", "TV"],), ("Ann",), [("Bo",)], None),
        (1, "H", (["desk"],), ("Ann",), [], "n"),
        (2, "G", (["TV"],), ("Bo",), [("Ann",)], None),
        (4, None, ([],), (None,), [], None),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_document_edits(spark):
    docs = _docs(spark)
    assert sorted(r[0] for r in D.find(docs, F.col("guest.name") == "Ann").collect()) == [1, 3]
    hit = D.find(docs, D.array_has("room.facilities", "TV") & D.array_has_field("guests", "name", "Ann"))
    assert [r[0] for r in hit.collect()] == [2]
    left = D.delete_one(docs, F.col("guest.name") == "Ann", "id")
    assert sorted(r[0] for r in left.collect()) == [2, 3, 4]
    assert D.delete_one(docs, F.col("guest.name") == "Zed", "id").count() == 4
    upd = D.update_one(docs, F.col("guest.name") == "Ann", {"notes": F.lit("late")}, "id")
    assert {r["id"]: r["notes"] for r in upd.collect()} == {1: "late", 2: None, 3: None, 4: None}
    arr = D.update_elements(docs, F.col("hotel") == "H", "room.facilities", "TV", "flat TV")
    got = {r["id"]: r["room"]["facilities"] for r in arr.collect()}
    assert got[3] == ["flat TV", "desk", "flat TV"] and got[2] == ["TV"] and got[4] == []
    counts = {r[0]: r[1] for r in D.group_count(docs, "hotel", "n").collect()}
    assert counts == {"H": 2, "G": 1, None: 1}


def test_duplicate_keys_compares_columns_not_their_text(spark):
    df = spark.createDataFrame([("a/b", "c"), ("a", "b/c"), ("x", "y"), ("x", "y"), (None, "y")], "o string, i string")
    got = Q.duplicate_keys(df, "lines", ["o", "i"], F.concat_ws("/", "o", "i")).collect()
    assert [tuple(r) for r in got] == [("lines", "x/y", 2)]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_key_ranges_follow_each_other(spark, parts):
    sizes = {f"O{i * 7919 % 1000:03d}": i % 4 + 1 for i in range(300)}
    df = spark.createDataFrame(list(sizes.items()), "code string, n long").repartition(parts)
    first, expected = 11, {}
    for code in sorted(sizes):
        expected[code] = first
        first += sizes[code]
    ranged = L.assign_key_ranges(df, "code", "n", "first", 10)
    assert {r["code"]: r["first"] for r in ranged.collect()} == expected


def test_first_row_of_repeated_keys(spark):
    rows = [("a", 2, "late"), ("a", 1, "early"), ("b", None, "only"), ("c", 1, "x"), ("c", 1, "x")]
    df = spark.createDataFrame(rows, "code string, day int, note string")
    looked_at = []
    out = L.keep_first_of_repeated(df, "code", ["day"], lambda codes: looked_at.append(codes) or codes)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "early"), ("b", None, "only"), ("c", 1, "x")]
    assert sorted(r.code for r in looked_at[0].collect()) == ["a", "c"]


def test_compare_rows(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "a string, b string, n int")
    first = table(("x", None, 1), ("x", None, 1), ("y", "z", 2))
    counts = lambda second: tuple(L.compare_rows(first, second).first())
    assert counts(table(("y", "z", 2), ("x", None, 1), ("x", None, 1))) == (3, 3, 0)
    # one repeat less, and a value that moved to the other column
    assert counts(table(("y", "z", 2), ("x", None, 1))) == (3, 2, 1)
    assert counts(table(("y", "z", 2), ("x", None, 1), (None, "x", 1))) == (3, 3, 2)
    assert tuple(L.compare_rows(table(), table()).first()) == (0, 0, 0)
