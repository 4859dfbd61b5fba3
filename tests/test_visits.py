"""Gym visit pipeline: literal per-batch steps against the one-pass job."""

import datetime as dt

from pyspark.sql import functions as F

from wareloom.plans import visits as V
from wareloom.plans.gyms import listed_gyms, with_rules

MEMBERS = [
    (1, "P1", "Lind", "Ava"),
    (2, "P2", "Berg", "Noor"),
    (3, "P3", "Saar", "Eli"),
]

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def at(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, 0)


# v_id, visit_date, gym, code, name, in, out, flag, arrived_at
ROWS = [
    # whole visits, "last first"
    (1, D1, "TS-001", "P1", "Lind Ava", "9:00", "10:00", 0, at(D1)),
    (2, D1, "TS-001", "P1", "Lind Ava", "9:00", "10:00", 0, at(D1)),  # twin: both load
    (3, D1, "TS-001", "P1", "Lind Ava", "9:00", "10:00", 0, at(D2)),  # equal, later: skipped
    (4, D1, "TS-002", "P2", "Berg Noor", "16:30", "18:20", 0, at(D1)),
    (5, D1, "TS-002", "P2", "Berg Noor", "12:00", None, 0, at(D1)),  # no out: flagged
    (6, D1, "TS-002", "P2", "Noor Berg", "12:00", "13:00", 0, at(D1)),  # wrong order: flagged
    (7, D1, "TS-003", "P3", None, "10:00", "11:00", 0, at(D1)),  # null name loads, Morning
    (8, D1, "TS-003", "P3", "Saar Eli", "14:00", "13:00", 0, at(D1)),  # out before in
    (9, D1, "TS-003", "P9", "Nobody Here", "14:00", "15:00", 0, at(D1)),  # unknown member
    (10, D1, "TS-004", "P1", "Lind Ava", "17:00", "18:00", None, at(D1)),  # null flag
    # halves, "first last"
    (11, D1, "SC-001", "P1", "Ava Lind", "8:00", None, 0, at(D1)),
    (12, D1, "SC-001", "P1", "Ava Lind", None, "9:00", 0, at(D2)),  # completes next day
    (13, D1, "SC-001", "P1", "Ava Lind", None, "9:30", 0, at(D3)),  # lone late half: purged
    (14, D2, "SC-002", "P2", "Noor Berg", "18:00", None, 0, at(D2)),  # lone in: waits
    (15, D2, "SC-003", "P3", "Eli Saar", "7:00", None, 0, at(D2)),
    (16, D2, "SC-003", "P3", "Eli Saar", None, "8:10", 0, at(D2)),
    (17, D2, "SC-003", "P3", "Eli Saar", "9:00", None, 0, at(D3)),  # second visit same day
    (18, D2, "SC-003", "P3", "Eli Saar", None, "9:40", 0, at(D3)),
    (19, D2, "SC-003", "P3", "Saar Eli", None, "9:50", 0, at(D3)),  # wrong format: flagged
    (20, D3, "SC-004", None, "Ava Lind", "9:00", None, 0, at(D3)),  # null code: stays
    (21, None, "SC-004", "P1", "Ava Lind", "9:00", None, 0, at(D3)),  # no date: refused
    (22, D3, "SC-004", "P1", "Ava Lind", "25:61", None, 0, at(D3)),  # bad time: refused
    (23, D3, "TS-005", "P2", "Berg Noor", None, "10:00", 0, at(D3)),  # whole, no in: refused
    (24, D3, "TS-005", "P2", "Berg Noor", "10:00", "10:00", 0, at(D3)),  # zero minutes
    (25, D1, "SC-005", "P2", "Noor Berg", "10:00", None, 0, at(D1)),
    (26, D1, "SC-005", "P2", "Noor Berg", None, "9:00", 0, at(D1)),  # halves fold out before in
    (27, D2, "XX-001", "P2", "Noor Berg", "10:00", "11:00", 0, at(D2)),  # unknown gym
]

SCHEMA = (
    "v_id bigint, visit_date date, gym_code string, personal_code string, visitor_name string, "
    "time_in string, time_out string, require_manual_processing int, arrived_at timestamp_ntz"
)


def _frames(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    members = spark.createDataFrame(MEMBERS, "member_id bigint, personal_code string, last_name string, first_name string")
    return raw, members


def _loop(spark, raw, members):
    staged = V.stage(raw)
    state = V.empty_state(spark, staged.drop("batch_day"))
    days = sorted(r[0] for r in staged.select("batch_day").distinct().collect())
    for day in days:
        batch = staged.filter(F.col("batch_day") == day).drop("batch_day")
        state = V.process_batch(state, batch, members)
        # cut the lineage each batch, as a batch job between runs would
        state = V.VisitState(
            dates=state.dates.checkpoint(),
            fact=state.fact.checkpoint(),
            staging=state.staging.checkpoint(),
        )
    return state


def _left(staging):
    return sorted(tuple(r) for r in staging.select("v_id", "require_manual_processing").collect())


def _facts(df):
    return sorted(
        tuple(r) for r in df.select("gym_code", "member_id", "visit_date", "visit_duration", "day_part").collect()
    )


def test_one_pass_equals_batch_loop(spark):
    raw, members = _frames(spark)
    looped = _loop(spark, raw, members)
    staged = V.stage(raw)
    empty = V.empty_state(spark, staged.drop("batch_day"))
    one_pass = V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)
    assert _facts(one_pass.fact) == _facts(looped.fact)
    assert _left(one_pass.staging) == _left(looped.staging)
    assert sorted(r[0] for r in one_pass.dates.select("date_key").collect()) == sorted(
        r[0] for r in looped.dates.select("date_key").collect()
    )


def test_expected_visits(spark):
    raw, members = _frames(spark)
    staged = V.stage(raw)
    empty = V.empty_state(spark, staged.drop("batch_day"))
    state = V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)
    facts = _facts(state.fact)
    assert facts.count(("TS-001", 1, D1, 60, "Morning")) == 2
    assert ("TS-002", 2, D1, 110, "Day") in facts
    assert ("TS-003", 3, D1, 60, "Morning") in facts
    assert ("SC-001", 1, D1, 60, "Morning") in facts
    assert ("SC-003", 3, D2, 70, "Morning") in facts
    assert ("SC-003", 3, D2, 40, "Morning") in facts
    assert ("SC-005", 2, D1, -60, "Morning") in facts
    assert ("TS-005", 2, D3, 0, "Morning") in facts
    assert len(facts) == 9
    ids = [r[0] for r in state.fact.select("visit_id").collect()]
    assert len(set(ids)) == len(ids)
    left = {r[0] for r in state.staging.select("v_id").collect()}
    assert left == {5, 6, 8, 9, 10, 14, 19, 20, 27}


def test_quarantine(spark):
    raw, _ = _frames(spark)
    assert sorted(r[0] for r in V.quarantine(raw).select("v_id").collect()) == [21, 22, 23]


def test_day_part_edges(spark):
    df = spark.createDataFrame([(36000,), (36060,), (61200,), (61260,)], "t int")
    parts = [r[0] for r in df.select(V.day_part(F.col("t"))).collect()]
    assert parts == ["Morning", "Day", "Day", "Evening"]


def test_state_resume(spark):
    """Running the first day, then the rest on top of its state, equals one run."""
    raw, members = _frames(spark)
    staged = V.stage(raw)
    empty = V.empty_state(spark, staged.drop("batch_day"))
    first = V.run_batches(staged.filter(F.col("batch_day") == D1), members, empty.fact, empty.staging, empty.dates)
    first = V.VisitState(first.dates.cache(), first.fact.cache(), first.staging.cache())
    rest = V.run_batches(staged.filter(F.col("batch_day") > D1), members, first.fact, first.staging, first.dates)
    whole = V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)
    assert _facts(rest.fact) == _facts(whole.fact)
    ids = [r[0] for r in rest.fact.select("visit_id").collect()]
    assert len(set(ids)) == len(ids)


def _random_rows(seed, n=60):
    """Made-up check-ins: a few members and gyms over four arrival days,
    with late halves, repeats, wrong names and NULL flags."""
    import random

    rng = random.Random(seed)
    days = [D1, D2, D3, dt.date(2024, 3, 4)]
    gyms = ["TS-001", "TS-002", "SC-001", "SC-002", None]
    codes = ["P1", "P2", "P3", "P9", None]
    names = {"P1": ("Lind", "Ava"), "P2": ("Berg", "Noor"), "P3": ("Saar", "Eli")}
    rows = []
    for v in range(1, n + 1):
        gym = rng.choice(gyms)
        code = rng.choice(codes)
        visit = rng.choice(days[:3])
        arrival = visit + dt.timedelta(days=rng.choice([0, 0, 0, 1, 2]))
        last, first = names.get(code, ("X", "Y"))
        whole = gym is not None and gym.startswith("TS")
        name = f"{last} {first}" if whole else f"{first} {last}"
        if rng.random() < 0.1:
            name = "Wrong Name"
        if rng.random() < 0.05:
            name = None
        t_in = f"{rng.randint(6, 20)}:{rng.choice(['00', '15', '30', '45'])}"
        t_out = f"{rng.randint(6, 22)}:{rng.choice(['00', '10', '40'])}"
        if not whole and gym is not None:
            if rng.random() < 0.5:
                t_out = None
            else:
                t_in = None
        elif rng.random() < 0.1:
            t_out = None
        flag = None if rng.random() < 0.05 else 0
        rows.append((v, visit, gym, code, name, t_in, t_out, flag, at(arrival, rng.randint(6, 22))))
        if rng.random() < 0.1:
            rows.append((v + 1000, visit, gym, code, name, t_in, t_out, flag, at(arrival, 23)))
    return rows


def test_one_pass_equals_loop_on_random_feeds(spark):
    members = spark.createDataFrame(MEMBERS, "member_id bigint, personal_code string, last_name string, first_name string")
    for seed in (1, 2, 3):
        raw = spark.createDataFrame(_random_rows(seed), SCHEMA)
        looped = _loop(spark, raw, members)
        staged = V.stage(raw)
        empty = V.empty_state(spark, staged.drop("batch_day"))
        one_pass = V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)
        assert _facts(one_pass.fact) == _facts(looped.fact), seed
        assert _left(one_pass.staging) == _left(looped.staging), seed


def test_staging_history(spark):
    raw, members = _frames(spark)
    staged = V.stage(raw)
    empty = V.empty_state(spark, staged.drop("batch_day"))
    state = V.run_batches(staged, members, empty.fact, empty.staging, empty.dates)
    # after the first batch, the lone in half 11 waits; it leaves in batch 2
    after_first = {r["v_id"] for r in V.staging_after(state.history, D1).collect()}
    looped = _loop_until(spark, raw, members, D1)
    assert after_first == {r["v_id"] for r in looped.staging.collect()}
    row11 = state.history.filter("v_id = 11").first()
    assert row11["entered_batch"] == D1 and row11["left_batch"] == D2


def _loop_until(spark, raw, members, last_day):
    staged = V.stage(raw)
    state = V.empty_state(spark, staged.drop("batch_day"))
    days = sorted(r[0] for r in staged.select("batch_day").distinct().collect())
    for day in [d for d in days if d <= last_day]:
        batch = staged.filter(F.col("batch_day") == day).drop("batch_day")
        state = V.process_batch(state, batch, members)
    return state


def test_peak_occupancy(spark):
    # made-up visits in seconds since midnight; the second is sent twice, the
    # third starts as the first ends, the last one takes no time
    rows = [(D1, "G", "P1", 100, 200), (D1, "G", "P2", 150, 300), (D1, "G", "P2", 150, 300)]
    rows += [(D1, "G", "P3", 200, 250), (D2, "G", "P1", 50, 60), (D3, "G", "P1", 70, 70)]
    visits = spark.createDataFrame(rows, "visit_date date, gym_code string, personal_code string, time_in int, time_out int")
    got = sorted(tuple(r) for r in V.peak_occupancy(visits).collect())
    assert got == [("G", D1, 3, 2, 150), ("G", D2, 1, 1, 50)]


def _onboarded(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/gym_checkins.parquet")
    members = spark.createDataFrame(MEMBERS, "member_id bigint, personal_code string, last_name string, first_name string")
    members.write.parquet(f"{folder}/gym_members.parquet")
    return {tuple(r) for r in V.run_visit_gym_onboarding(spark, str(folder)).collect()}


def test_new_gyms_need_no_code(spark, tmp_path):
    # made-up gyms: one sends whole visits written "first last", one halves
    # written "last first", one whole visits of nobody known, one as many of each kind
    rows = [
        (1, D1, "NEW", "P1", "Ava Lind", "9:00", "10:00", 0, at(D1)),
        (2, D1, "NEW", "P2", "Noor Berg", "9:00", "11:00", 0, at(D1)),
        (3, D2, "NEW", "P3", "Saar Eli", "9:00", "11:00", 0, at(D2)),  # wrong order here: flagged
        (4, D1, "OLD", "P1", "Lind Ava", "12:00", None, 0, at(D1)),
        (5, D1, "OLD", "P1", "Lind Ava", None, "13:00", 0, at(D2)),
        (6, D1, "GUEST", "P9", "Some One", "12:00", "13:00", 0, at(D1)),
        (7, D1, "TIE", "P1", "Lind Ava", "12:00", "13:00", 0, at(D1)),
        (8, D1, "TIE", "P1", "Lind Ava", "14:00", None, 0, at(D1)),
        (9, D1, None, "P1", "Lind Ava", "14:00", None, 0, at(D1)),
    ]
    want = {("NEW", "whole", "first last", 2), ("OLD", "halves", "last first", 1), ("GUEST", "whole", None, 0), ("TIE", None, "last first", 0)}
    assert _onboarded(spark, tmp_path / "a", rows) == want
    renamed = [(*r[:2], "TS-001" if r[2] == "OLD" else r[2], *r[3:]) for r in rows]
    assert _onboarded(spark, tmp_path / "b", renamed) == {("TS-001" if g == "OLD" else g, *rest) for g, *rest in want}


def test_observed_rules_equal_the_register(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {tuple(r) for r in V.run_visit_gym_onboarding(spark, folder).collect()}
    assert {r[:3] for r in found} >= {tuple(r) for r in V.listed_gyms(spark).collect()}
    listed = V.run_visit_batches(spark, folder).groupBy("gym_code").count()
    assert {tuple(r) for r in listed.collect()} <= {(r[0], r[3]) for r in found}


def test_times_end_with_the_text(spark):
    raw, _ = _frames(spark)
    # made-up time with a line break after it
    broken = raw.where("v_id = 1").withColumn("time_in", F.lit("9:00\n"))
    assert V.quarantine(broken).count() == 1


def test_checkins_of_a_busy_gym_stay_spread(spark):
    rows = spark.range(400).select("id", F.lit("SC-001").alias("gym_code")).repartition(4)
    ruled = with_rules(rows, listed_gyms(spark)).withColumn("task", F.spark_partition_id())
    assert ruled.where("sends = 'halves'").groupBy("task").count().count() == 4
