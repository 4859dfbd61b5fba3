"""Type 2 history: moves, NULL cities, name-only changes, reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wareloom.operators.scd import as_of, keep_stored_keys, scd2_history, scd2_merge

DIM = (
    "customer_key bigint, email string, first_name string, last_name string, city string, "
    "country string, valid_from date, valid_to date, is_current boolean"
)
SNAP = (
    "email string, first_name string, last_name string, city string, country string, "
    "registered_at timestamp_ntz, extract_date date"
)

d = dt.date
def ts(y, m, dd):
    return dt.datetime(y, m, dd, 9, 30)


def rows(spark):
    return spark.createDataFrame(
        [
            ("a@x", "Ann", "Lee", "Oslo", "NO", ts(2023, 1, 5), d(2023, 1, 6)),
            ("a@x", "Ann", "Lee", "Oslo", "NO", ts(2023, 1, 5), d(2023, 3, 1)),  # unchanged resend
            ("a@x", "Anne", "Lee", "Oslo", "NO", ts(2023, 1, 5), d(2023, 4, 1)),  # name only
            ("a@x", "Anne", "Lee", "Bergen", "NO", ts(2023, 1, 5), d(2023, 6, 1)),  # move
            ("b@x", "Bo", "Ek", None, "SE", ts(2023, 2, 1), d(2023, 2, 2)),
            ("b@x", "Bo", "Ek", "Lund", "SE", ts(2023, 2, 1), d(2023, 5, 1)),  # NULL -> city
            ("b@x", "Bo", "Ek", None, "SE", ts(2023, 2, 1), d(2023, 7, 1)),  # city -> NULL
            ("c@x", "Cy", "Do", "Rome", "IT", ts(2023, 3, 1), d(2023, 3, 1)),  # vanishes later
        ],
        SNAP,
    )


def merge(dim, snaps):
    return scd2_merge(
        dim, snaps, key="email", tracked=["city", "country"], carried=["first_name", "last_name"],
        snapshot_date="extract_date", first_valid_from="registered_at", surrogate="customer_key",
    )


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_from_empty(spark):
    out = merge(spark.createDataFrame([], DIM), rows(spark))
    got = _sorted(out)
    assert got == sorted([
        (1, "a@x", "Ann", "Lee", "Oslo", "NO", d(2023, 1, 5), d(2023, 5, 31), False),
        (5, "a@x", "Anne", "Lee", "Bergen", "NO", d(2023, 6, 1), None, True),
        (2, "b@x", "Bo", "Ek", None, "SE", d(2023, 2, 1), d(2023, 4, 30), False),
        (4, "b@x", "Bo", "Ek", "Lund", "SE", d(2023, 5, 1), d(2023, 6, 30), False),
        (6, "b@x", "Bo", "Ek", None, "SE", d(2023, 7, 1), None, True),
        (3, "c@x", "Cy", "Do", "Rome", "IT", d(2023, 3, 1), None, True),
    ])
    cur = out.filter("is_current").groupBy("email").count().filter("count > 1")
    assert cur.count() == 0


def test_incremental_equals_one_run(spark):
    snaps = rows(spark)
    first = merge(spark.createDataFrame([], DIM), snaps.filter(F.col("extract_date") <= d(2023, 4, 30)))
    first = spark.createDataFrame(first.collect(), DIM)
    second = merge(first, snaps.filter(F.col("extract_date") > d(2023, 4, 30)))
    once = merge(spark.createDataFrame([], DIM), snaps)
    assert _sorted(second) == _sorted(once)
    stored = {r["customer_key"]: (r["email"], r["valid_from"]) for r in first.collect()}
    after = {r["customer_key"]: (r["email"], r["valid_from"]) for r in second.collect()}
    assert all(after[k] == v for k, v in stored.items())


def test_rerun_with_no_new_extracts_changes_nothing(spark):
    once = merge(spark.createDataFrame([], DIM), rows(spark))
    once = spark.createDataFrame(once.collect(), DIM)
    again = merge(once, rows(spark).limit(0))
    assert _sorted(again) == _sorted(once)


def test_backdated_change_fails(spark):
    bad = spark.createDataFrame(
        [
            ("z@x", "Zo", "Ra", "Oslo", "NO", ts(2023, 5, 10), d(2023, 5, 1)),
            ("z@x", "Zo", "Ra", "Rome", "IT", ts(2023, 5, 10), d(2023, 5, 9)),
        ],
        SNAP,
    )
    with pytest.raises(Exception):
        merge(spark.createDataFrame([], DIM), bad).collect()


def test_as_of(spark):
    dim = merge(spark.createDataFrame([], DIM), rows(spark))
    facts = spark.createDataFrame(
        [("a@x", d(2023, 2, 1)), ("a@x", d(2023, 6, 1)), ("a@x", d(2022, 1, 1)), ("q@x", d(2023, 1, 1))],
        "email string, day date",
    )
    out = as_of(facts, dim, "email", "day", columns=["city"])
    got = sorted((r["email"], r["day"], r["as_of_city"]) for r in out.collect())
    assert got == sorted([
        ("a@x", d(2023, 2, 1), "Oslo"), ("a@x", d(2023, 6, 1), "Bergen"),
        ("a@x", d(2022, 1, 1), None), ("q@x", d(2023, 1, 1), None),
    ])


def test_as_of_equals_a_search_through_all_versions(spark):
    import random

    rng = random.Random(3)
    versions = []
    for email in ("hot@x", "a@x"):
        begins = sorted(rng.sample(range(400), 40))
        for i, (b, nxt) in enumerate(zip(begins, begins[1:] + [None])):
            # some versions end before the next begins, the last of one key too
            end = nxt - 1 - (i % 3 == 0) if nxt else (None if email == "a@x" else b + 5)
            if end is None or end >= b:
                versions.append((email, d(2023, 1, 1) + dt.timedelta(b), end if end is None else d(2023, 1, 1) + dt.timedelta(end), f"city {b}"))
    facts = [(i, rng.choice(["hot@x", "hot@x", "a@x", "none@x", None]), d(2022, 12, 20) + dt.timedelta(rng.randrange(430))) for i in range(900)]
    facts.append((900, "a@x", None))

    def city(email, day):
        found = [v[3] for v in versions if day and v[0] == email and v[1] <= day and (v[2] is None or day <= v[2])]
        return found[0] if found else None

    # a fact's own column may be called like those used inside
    sales = spark.createDataFrame(facts, "id int, email string, _day date")
    dim = spark.createDataFrame(versions, "email string, valid_from date, valid_to date, city string")
    out = as_of(sales, dim, "email", "_day", columns=["city"])
    assert out.columns == ["id", "email", "_day", "as_of_valid_from", "as_of_city"]
    assert sorted((r["id"], r["as_of_city"]) for r in out.collect()) == [(i, city(e, day)) for i, e, day in facts]


def _sequential(extracts):
    """Plain reading of the rule: apply extracts per email in date order."""
    versions = []
    by_email = {}
    for e in sorted(extracts, key=lambda r: (r[0], r[6])):
        by_email.setdefault(e[0], []).append(e)
    for email, rows in by_email.items():
        cur = None
        for email_, first, last, city, country, reg, day in rows:
            if cur is None:
                cur = dict(email=email, first=first, last=last, city=city, country=country,
                           valid_from=reg.date(), opened=day, valid_to=None)
                versions.append(cur)
            elif (city, country) != (cur["city"], cur["country"]):
                cur["valid_to"] = day - dt.timedelta(days=1)
                cur = dict(email=email, first=first, last=last, city=city, country=country,
                           valid_from=day, opened=day, valid_to=None)
                versions.append(cur)
    versions.sort(key=lambda v: (v["opened"], v["email"]))
    return sorted(
        (i + 1, v["email"], v["first"], v["last"], v["city"], v["country"], v["valid_from"], v["valid_to"],
         v["valid_to"] is None)
        for i, v in enumerate(versions)
    )


def test_merge_equals_sequential_rule_on_random_histories(spark):
    import random

    rng = random.Random(7)
    cities = ["Oslo", "Bergen", None]
    extracts = []
    # one made-up customer with many extracts (a hot key) and a few ordinary ones
    for email, n in (("hot@x", 120), ("a@x", 6), ("b@x", 3)):
        reg = dt.datetime(2022, 1, 3, 8, 0)
        days = sorted(rng.sample(range(0, 700), n))
        for k in days:
            extracts.append(
                (email, "F", "L", rng.choice(cities), rng.choice(["NO", "SE"]), reg, d(2022, 1, 4) + dt.timedelta(days=k))
            )
    got = _sorted(merge(spark.createDataFrame([], DIM), spark.createDataFrame(extracts, SNAP)))
    assert got == _sequential(extracts)


def test_late_snapshot_splits_a_version_and_keys_stay(spark):
    day = dt.date
    columns = "email string, name string, city string, d date, registered date"
    rows = [("a", "A", "X", day(2024, 1, 5), day(2024, 1, 1)), ("a", "A", "Y", day(2024, 5, 1), day(2024, 1, 1))]
    late = [("a", "A", "Y", day(2024, 3, 1), day(2024, 1, 1)), ("a", "A", "Z", day(2024, 2, 1), day(2024, 1, 1))]
    empty = spark.createDataFrame(
        [], "k long, email string, name string, city string, valid_from date, valid_to date, is_current boolean, seen date"
    )
    merge = lambda some: scd2_merge(
        empty, spark.createDataFrame(some, columns), "email", ["city"], ["name"], "d", "registered", "k", "seen"
    )
    stored = merge(rows)
    got = keep_stored_keys(stored, merge(rows + late), "email", "k", "seen", 2)
    assert sorted((r.valid_from, r.city, r.k) for r in got.collect()) == [
        (day(2024, 1, 1), "X", 1),
        (day(2024, 2, 1), "Z", 3),
        (day(2024, 3, 1), "Y", 2),
    ]


def test_late_first_snapshot_leaves_the_key_its_city(spark):
    day = dt.date
    columns = "email string, city string, d date, registered date"
    empty = spark.createDataFrame([], "k long, email string, city string, valid_from date, valid_to date, is_current boolean, seen date")
    merge = lambda some: scd2_merge(empty, spark.createDataFrame(some, columns), "email", ["city"], [], "d", "registered", "k", "seen")
    # made-up customers; the second was registered after the first export with them
    rows = [("a", "Rome", day(2024, 3, 1), day(2024, 1, 1)), ("b", "Bonn", day(2024, 3, 1), day(2024, 4, 1))]
    late = [("a", "Oslo", day(2024, 2, 1), day(2024, 1, 1))]
    got = keep_stored_keys(merge(rows), merge(rows + late), "email", "k", "seen", 2).collect()
    assert sorted((r.email, r.city, r.k, r.is_current) for r in got) == [("a", "Oslo", 3, False), ("a", "Rome", 1, True), ("b", "Bonn", 2, True)]


def test_history_moves_each_snapshot_once(spark):
    history = scd2_history(rows(spark), "email", ["city", "country"], ["first_name", "last_name"], "extract_date", "registered_at", "opened_on")
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.email, r.city, r.valid_from) for r in history.where("is_current").collect() if r.city) == [
        ("a@x", "Bergen", d(2023, 6, 1)), ("c@x", "Rome", d(2023, 3, 1))
    ]


def test_as_of_sorted_with_versions(spark):
    day = lambda d: dt.date(2025, 1, d)
    dim = spark.createDataFrame(
        [("a", day(2), day(4), "Rome"), ("a", day(5), None, "Oslo"), ("b", day(1), day(3), "Bonn"), (None, day(1), None, "?")],
        "email string, valid_from date, valid_to date, city string",
    )
    facts = spark.createDataFrame(
        [(1, "a", day(1)), (2, "a", day(4)), (3, "a", day(5)), (4, "b", day(9)), (5, None, day(2)), (6, "a", None), (7, "a", day(4))],
        "id int, email string, day date",
    )
    found = as_of(facts, dim, "email", "day", columns=["city"], few_a_day=True)
    assert found.columns == as_of(facts, dim, "email", "day", columns=["city"]).columns
    assert {r.id: r.as_of_city for r in found.collect()} == {1: None, 2: "Rome", 3: "Oslo", 4: None, 5: None, 6: None, 7: "Rome"}
