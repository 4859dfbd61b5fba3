"""Gym visit pipeline: a raw check-in feed -> visit fact, calendar, staging.

Two kinds of gyms send check-ins.  Whole-visit gyms send one row per visit,
half-visit gyms an in row and a separate out row.  Which kind a gym is and
whether it writes visitors "last first" or "first last" comes from a table of
rules (:mod:`wareloom.plans.gyms`).  Times are ``H:mm`` text.

One batch runs these steps over the staging table (leftovers plus the new
rows):

1. :func:`observed_dates` - a calendar row for every staged date;
2. :func:`flag_invalid` - known members whose name breaks their gym's format,
   or whose out time precedes the in time, are flagged for manual review;
3. :func:`flag_incomplete` - whole visits without an out time are flagged;
4. :func:`consolidate` - unflagged whole visits pass; unflagged halves fold per
   (date, gym, member) into latest in and latest out, when both exist;
5. :func:`measure` - gym and member resolved, minutes and part of day;
6. :func:`load_facts` - visits appended unless an equal visit is stored;
7. :func:`purge` - unflagged rows whose (gym, member, day) has a fact leave.

:func:`run_batches` computes the result of running the batches one arrival
day after another in one set-based pass (see its docstring for why it is
exact), so the whole feed is a handful of shuffles rather than one job per
day.  The literal step functions stay the reference for a single batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wareloom.functions import calendar as cal
from wareloom.functions.timeofday import clock_seconds, is_clock_text, seconds_of
from wareloom.operators.loading import max_key
from wareloom.plans.gyms import HALF_VISIT_GYMS, RULES, WHOLE_VISIT_GYMS, listed_gyms, observed_gyms, with_rules
from wareloom.session import cut_lineage, fresh_path, read_table, work_tables

# Part of day by time_in: up to 10:00 Morning, up to 17:00 Day, else Evening.
MORNING_UNTIL = seconds_of(10)
DAY_UNTIL = seconds_of(17)

STAGING_COLUMNS = (
    "v_id",
    "visit_date",
    "gym_code",
    "personal_code",
    "visitor_name",
    "time_in",
    "time_out",
    "require_manual_processing",
)
FACT_COLUMNS = ("visit_id", "gym_code", "member_id", "visit_date", "visit_duration", "day_part")
DATE_COLUMNS = (
    "date_key",
    "day_number_of_month",
    "month_number_of_year",
    "year_number",
    "day_name",
    "month_name",
)

FACT_SCHEMA = (
    "visit_id bigint, gym_code string, member_id bigint, visit_date date, "
    "visit_duration int, day_part string"
)
DATE_SCHEMA = (
    "date_key date, day_number_of_month int, month_number_of_year int, year_number int, "
    "day_name string, month_name string"
)


# How a row's gym sends visits; NULL for gyms without rules.
_WHOLE = "coalesce(sends = 'whole', false)"
_HALF = "coalesce(sends = 'halves', false)"


# ------------------------------------------------------------------ intake


def _bad_time(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.coalesce(is_clock_text(F.col(name)), F.lit(False))


def unparsable(raw: DataFrame) -> Column:
    """Rows that cannot enter staging: no date, a time that is not
    ``H:mm``/``HH:mm``, or a whole visit without an in time.  ``raw`` has the
    rules of the gyms."""
    return (
        F.col("visit_date").isNull()
        | _bad_time("time_in")
        | _bad_time("time_out")
        | (F.expr(_WHOLE) & F.col("time_in").isNull())
    )


def quarantine(raw: DataFrame, gyms: DataFrame | None = None) -> DataFrame:
    """Check-ins refused at intake (see :func:`unparsable`)."""
    ruled = with_rules(raw, listed_gyms(raw.sparkSession) if gyms is None else gyms)
    return ruled.filter(unparsable(ruled)).select(*raw.columns)


def stage(raw: DataFrame, gyms: DataFrame | None = None) -> DataFrame:
    """Check-ins accepted at intake, with the rules of their gym, the arrival day
    as ``batch_day`` and times as seconds since midnight (``t_in``, ``t_out``).
    ``gyms`` are the gyms' rules, by default those of the register."""
    ruled = with_rules(raw, listed_gyms(raw.sparkSession) if gyms is None else gyms)
    return ruled.filter(~unparsable(ruled)).select(
        *STAGING_COLUMNS,
        *RULES,
        F.to_date("arrived_at").alias("batch_day"),
        clock_seconds(F.col("time_in")).alias("t_in"),
        clock_seconds(F.col("time_out")).alias("t_out"),
    )


# ------------------------------------------------------ steps of one batch


def observed_dates(calendar: DataFrame, staging: DataFrame) -> DataFrame:
    """Calendar rows to add: staged dates not in ``calendar`` yet."""
    days = staging.select(F.col("visit_date").alias("date_key")).distinct()
    new = days.join(calendar.select("date_key"), "date_key", "left_anti")
    d = F.col("date_key")
    return new.select(
        d,
        F.dayofmonth(d).alias("day_number_of_month"),
        F.month(d).alias("month_number_of_year"),
        F.year(d).alias("year_number"),
        cal.day_name(d).alias("day_name"),
        cal.month_name(d).alias("month_name"),
    )


def _with_member(staging: DataFrame, members: DataFrame) -> DataFrame:
    m = members.select(
        F.col("personal_code").alias("_pc"),
        F.col("member_id").alias("_member_id"),
        F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"),
    )
    return staging.join(m, staging["personal_code"] == m["_pc"], "left").drop("_pc")


def invalid_condition() -> Column:
    """Known member whose name breaks the gym's format or whose out time
    precedes the in time (needs the member columns of ``_with_member``)."""
    last_first = F.concat(F.col("_last"), F.lit(" "), F.col("_first"))
    first_last = F.concat(F.col("_first"), F.lit(" "), F.col("_last"))
    right = F.when(F.col("name_order") == "last first", last_first).when(F.col("name_order") == "first last", first_last)
    misnamed = F.coalesce(F.col("visitor_name") != right, F.lit(False))
    reversed_times = F.col("t_in").isNotNull() & F.col("t_out").isNotNull() & (F.col("t_out") < F.col("t_in"))
    return F.col("_member_id").isNotNull() & (misnamed | reversed_times)


def flag_invalid(staging: DataFrame, members: DataFrame) -> DataFrame:
    """Set ``require_manual_processing`` to 1 on invalid rows of known
    members; every other row keeps its flag, NULL included."""
    j = _with_member(staging, members)
    return j.withColumn(
        "require_manual_processing",
        F.when(invalid_condition(), F.lit(1)).otherwise(F.col("require_manual_processing")),
    ).drop("_member_id", "_first", "_last")


def flag_incomplete(staging: DataFrame) -> DataFrame:
    """Flag whole visits that lack an out time, member known or not."""
    incomplete = F.expr(_WHOLE) & F.col("time_out").isNull()
    return staging.withColumn(
        "require_manual_processing",
        F.when(incomplete, F.lit(1)).otherwise(F.col("require_manual_processing")),
    )


def consolidate(staging: DataFrame) -> DataFrame:
    """Visits of unflagged rows: whole visits one per row, halves folded
    per (date, gym, personal code) to the latest in and latest out (both
    required).  Times in seconds since midnight."""
    ok = staging.filter(F.col("require_manual_processing") == 0)
    whole = ok.filter(_WHOLE).select(
        "visit_date", "gym_code", "personal_code", F.col("t_in").alias("time_in"), F.col("t_out").alias("time_out")
    )
    halves = (
        ok.filter(_HALF)
        .groupBy("visit_date", "gym_code", "personal_code")
        .agg(F.max("t_in").alias("time_in"), F.max("t_out").alias("time_out"))
        .filter(F.col("time_in").isNotNull() & F.col("time_out").isNotNull())
    )
    return whole.unionByName(halves)


def duration_minutes(t_in: Column, t_out: Column) -> Column:
    """Minutes from in to out, rounded half away from zero; may be negative."""
    return F.round((t_out - t_in) / F.lit(60.0)).cast("int")


def day_part(t_in: Column) -> Column:
    return (
        F.when(t_in <= MORNING_UNTIL, "Morning").when(t_in <= DAY_UNTIL, "Day").otherwise("Evening")
    )


def measure(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Resolve the member (unknown ones drop) and measure each visit."""
    m = members.select("personal_code", "member_id")
    return (
        visits.join(m, "personal_code")
        .select(
            "gym_code",
            "member_id",
            "visit_date",
            duration_minutes(F.col("time_in"), F.col("time_out")).alias("visit_duration"),
            day_part(F.col("time_in")).alias("day_part"),
        )
    )


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per gym and day the most visitors present at once, and from when (seconds
    since midnight).  ``visits`` are consolidated; equal ones count once, and a
    visitor leaving as another enters is not present beside them."""
    moves = visits.distinct().where("time_out > time_in").select(
        "gym_code",
        "visit_date",
        F.explode(
            F.array(
                F.struct(F.col("time_in").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("entered")),
                F.struct(F.col("time_out").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("entered")),
            )
        ).alias("move"),
    )
    # summed per moment first, so a day has at most one row a minute
    moments = moves.groupBy("gym_code", "visit_date", "move.moment").agg(
        F.sum("move.change").alias("change"), F.sum("move.entered").alias("entered")
    )
    so_far = Window.partitionBy("gym_code", "visit_date").orderBy("moment")
    return (
        moments.withColumn("present", F.sum("change").over(so_far))
        .groupBy("gym_code", "visit_date")
        .agg(F.sum("entered").alias("visits"), F.max(F.struct("present", (-F.col("moment")).alias("earliest"))).alias("top"))
        .select("gym_code", "visit_date", "visits", F.col("top.present").alias("peak"), (-F.col("top.earliest")).alias("peak_from"))
    )


FACT_MATCH = ["gym_code", "member_id", "visit_date", "visit_duration"]


def load_facts(fact: DataFrame, measured: DataFrame) -> DataFrame:
    """New fact rows: measured visits equal to no stored visit on (gym,
    member, date, duration); equal visits inside the batch all load.  New
    ids are unique and above the stored maximum."""
    fresh = measured.join(fact.select(*FACT_MATCH).distinct(), FACT_MATCH, "left_anti")
    top = max_key(fact, "visit_id")
    return fresh.withColumn(
        "visit_id", (F.lit(top) + F.monotonically_increasing_id() + 1).cast("long")
    ).select(*FACT_COLUMNS)


def purge(staging: DataFrame, fact: DataFrame, members: DataFrame) -> DataFrame:
    """Staging without unflagged rows whose (gym, member, date) has a fact,
    whatever its duration; flagged, NULL-flag and unknown rows stay."""
    m = members.select("personal_code", "member_id")
    done = fact.select("gym_code", "member_id", "visit_date").distinct()
    candidates = (
        staging.filter(F.col("require_manual_processing") == 0)
        .join(m, "personal_code")
        .join(done, ["gym_code", "member_id", "visit_date"], "left_semi")
        .select("v_id")
    )
    return staging.join(candidates, "v_id", "left_anti")


@dataclass
class VisitState:
    """What a batch leaves behind: calendar, fact and staging.

    ``history`` (set by :func:`run_batches`) lists every staged row with the
    batch it entered staging in and the batch it was purged in (NULL while
    it stays), so the staging table after any batch ``b`` is the rows with
    ``entered_batch <= b`` and ``left_batch`` NULL or after ``b``.  ``added``
    and ``added_dates`` are the fact and calendar rows that were not stored.
    """

    dates: DataFrame
    fact: DataFrame
    staging: DataFrame
    history: DataFrame | None = None
    added: DataFrame | None = None
    added_dates: DataFrame | None = None


def empty_state(spark: SparkSession, staging_like: DataFrame) -> VisitState:
    return VisitState(
        dates=spark.createDataFrame([], DATE_SCHEMA),
        fact=spark.createDataFrame([], FACT_SCHEMA),
        staging=staging_like.limit(0),
    )


def process_batch(state: VisitState, batch: DataFrame, members: DataFrame) -> VisitState:
    """Run the seven steps once: ``batch`` holds staged rows (see
    :func:`stage`) that arrived in this batch."""
    staging = state.staging.unionByName(batch)
    dates = state.dates.unionByName(observed_dates(state.dates, staging))
    staging = flag_incomplete(flag_invalid(staging, members))
    measured = measure(consolidate(staging), members)
    fact = state.fact.unionByName(load_facts(state.fact, measured))
    return VisitState(dates=dates, fact=fact, staging=purge(staging, fact, members))


# ------------------------------------------------- all batches in one pass


def final_flags(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Flags each row ends with.  Both flag rules depend only on the row and
    the member table, and flags are never cleared, so a row's flag after its
    first batch is its flag for good."""
    return flag_incomplete(flag_invalid(staged, members))


def run_batches(
    staged: DataFrame,
    members: DataFrame,
    fact: DataFrame,
    leftovers: DataFrame,
    calendar: DataFrame,
    last_id: int | None = None,
) -> VisitState:
    """Apply every arrival day of ``staged`` in order, on top of a stored
    state, in one set-based pass.

    ``staged`` rows carry ``batch_day``; ``leftovers`` are the staging rows a
    previous run left (flags already final).  ``fact``, ``leftovers`` and
    ``calendar`` may be cut down to the months of the staged dates; then
    ``last_id`` gives the largest visit id of the whole fact.  The result equals
    running :func:`process_batch` once per day, because:

    * flags depend only on the row, so they are final at arrival;
    * an unflagged whole visit of a known member is measured in its arrival
      batch and then purged, so it loads exactly when no equal visit came in
      an earlier batch (or is stored) - equal visits of the first batch all
      load;
    * unflagged halves of one (date, gym, member) accumulate until the first
      batch where the latest in and out both exist; that batch loads one
      visit from the accumulated rows and purges them.  After it, any half
      arriving for that day is purged in its own batch, and loads a visit
      only when its batch alone holds an in and an out whose duration no
      earlier visit of the day had;
    * a row stays in staging exactly when it is flagged (or NULL-flagged) or
      its (gym, member, date) never gets a fact.
    """
    m = members.select("personal_code", "member_id")
    start = F.lit("0001-01-01").cast("date")
    if "batch_day" not in leftovers.columns:
        leftovers = leftovers.withColumn("batch_day", start)
    rows = leftovers.unionByName(final_flags(staged, members).select(*leftovers.columns))
    added_dates = observed_dates(calendar, rows)
    ok = rows.filter(F.col("require_manual_processing") == 0).join(m, "personal_code")
    stored_days = fact.select("gym_code", "member_id", "visit_date").distinct().withColumn("_stored", F.lit(True))

    # whole visits: the first batch holding an equal visit loads all of its rows
    whole = ok.filter(_WHOLE).select(
        "gym_code",
        "member_id",
        "visit_date",
        duration_minutes(F.col("t_in"), F.col("t_out")).alias("visit_duration"),
        day_part(F.col("t_in")).alias("day_part"),
        "batch_day",
    )
    whole = whole.join(fact.select(*FACT_MATCH).distinct(), FACT_MATCH, "left_anti")
    first_batch = Window.partitionBy(*FACT_MATCH)
    whole_facts = whole.withColumn("_first", F.min("batch_day").over(first_batch)).filter(
        F.col("batch_day") == F.col("_first")
    )

    # halves: per day and member, fold batches in arrival order
    day_key = ["visit_date", "gym_code", "member_id"]
    per_batch = (
        ok.filter(_HALF)
        .groupBy(*day_key, "batch_day")
        .agg(F.max("t_in").alias("_bin"), F.max("t_out").alias("_bout"))
        .join(stored_days, ["gym_code", "member_id", "visit_date"], "left")
    )
    upto = Window.partitionBy(*day_key).orderBy("batch_day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*day_key).orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_cin", F.max("_bin").over(upto)).withColumn(
        "_cout", F.max("_bout").over(upto)
    )
    complete = F.col("_cin").isNotNull() & F.col("_cout").isNotNull()
    per_batch = per_batch.withColumn("_complete", complete).withColumn(
        "_was_complete", F.coalesce(F.max(F.col("_complete").cast("int")).over(before), F.lit(0)) == 1
    )
    has_fact_before = F.col("_stored").isNotNull() | F.col("_was_complete")
    candidates = per_batch.select(
        *day_key,
        "batch_day",
        F.when(has_fact_before, F.col("_bin")).otherwise(F.col("_cin")).alias("_in"),
        F.when(has_fact_before, F.col("_bout")).otherwise(F.col("_cout")).alias("_out"),
        (has_fact_before | F.col("_complete")).alias("_eligible"),
    ).filter(F.col("_eligible") & F.col("_in").isNotNull() & F.col("_out").isNotNull())
    candidates = candidates.select(
        "gym_code",
        "member_id",
        "visit_date",
        duration_minutes(F.col("_in"), F.col("_out")).alias("visit_duration"),
        day_part(F.col("_in")).alias("day_part"),
        "batch_day",
    ).join(fact.select(*FACT_MATCH).distinct(), FACT_MATCH, "left_anti")
    half_facts = candidates.withColumn("_first", F.min("batch_day").over(first_batch)).filter(
        F.col("batch_day") == F.col("_first")
    )

    top = max_key(fact, "visit_id") if last_id is None else last_id
    # materialized once: the history, the leftovers and the caller all read it
    new_facts = cut_lineage(
        whole_facts.drop("_first")
        .unionByName(half_facts.drop("_first"))
        .withColumn("visit_id", (F.lit(top) + F.monotonically_increasing_id() + 1).cast("long"))
        .select(*FACT_COLUMNS, "batch_day")
    )
    stored = fact if "batch_day" in fact.columns else fact.withColumn("batch_day", start)
    all_facts = stored.select(*FACT_COLUMNS, "batch_day").unionByName(new_facts)

    # a row leaves staging in the first batch, at or after its arrival, in
    # which its (gym, member, day) has a fact
    first_fact = all_facts.groupBy("gym_code", "member_id", "visit_date").agg(
        F.min("batch_day").alias("_first_fact")
    )
    purgeable = (F.col("require_manual_processing") == 0) & F.col("_first_fact").isNotNull()
    history = (
        rows.join(m, "personal_code", "left")
        .join(first_fact, ["gym_code", "member_id", "visit_date"], "left")
        .withColumn("entered_batch", F.col("batch_day"))
        .withColumn(
            "left_batch", F.when(purgeable, F.greatest(F.col("batch_day"), F.col("_first_fact")))
        )
        .select(*rows.columns, "entered_batch", "left_batch")
    )
    remaining = history.filter(F.col("left_batch").isNull()).select(*rows.columns)
    return VisitState(
        dates=calendar.unionByName(added_dates),
        fact=all_facts,
        staging=remaining,
        history=history,
        added=new_facts,
        added_dates=added_dates,
    )


# ---------------------------------------------------------- ready-made jobs


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "gym_checkins"), read_table(spark, folder, "gym_members")


def _one_batch_staging(spark: SparkSession, folder: str) -> DataFrame:
    raw, _ = _inputs(spark, folder)
    return stage(raw).drop("batch_day")


def run_all(spark: SparkSession, folder: str) -> VisitState:
    """Whole feed, batch per arrival day, starting from empty tables."""
    raw, members = _inputs(spark, folder)
    staged = stage(raw)
    empty = empty_state(spark, staged.drop("batch_day"))
    return run_batches(staged, members, empty.fact, empty.staging, empty.dates)


@work_tables()
def write_run(spark: SparkSession, folder: str, target: str) -> None:
    """Run the whole feed and write its tables below ``target``: the visit
    fact (with the batch each visit loaded in), the calendar, the staging
    history (entry and purge batch of every staged row) and the quarantine
    of refused check-ins."""
    raw, _ = _inputs(spark, folder)
    state = run_all(spark, folder)
    state.fact.write.mode("errorifexists").parquet(f"{target}/visit_fact")
    state.dates.write.mode("errorifexists").parquet(f"{target}/visit_dates")
    state.history.write.mode("errorifexists").parquet(f"{target}/staging_history")
    quarantine(raw).write.mode("errorifexists").parquet(f"{target}/quarantine")


def staging_after(history: DataFrame, batch_day) -> DataFrame:
    """The staging table as it stood after the batch of ``batch_day``."""
    b = F.lit(batch_day).cast("date")
    return history.filter(
        (F.col("entered_batch") <= b) & (F.col("left_batch").isNull() | (F.col("left_batch") > b))
    )


def run_visit_batches(spark: SparkSession, folder: str) -> DataFrame:
    from wareloom.plans import layers

    path = layers.visit_run(spark, folder)
    return spark.read.parquet(f"{path}/visit_fact").select(*FACT_COLUMNS)


def run_visit_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    from wareloom.plans import layers

    history = spark.read.parquet(f"{layers.visit_run(spark, folder)}/staging_history")
    return history.filter(F.col("left_batch").isNull()).select(
        "v_id", "visit_date", "gym_code", "personal_code", "require_manual_processing"
    )


def run_visit_dates_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    from wareloom.plans import layers

    return spark.read.parquet(f"{layers.visit_run(spark, folder)}/visit_dates")


def run_visit_dates(spark: SparkSession, folder: str) -> DataFrame:
    staging = _one_batch_staging(spark, folder)
    return observed_dates(spark.createDataFrame([], DATE_SCHEMA), staging)


def run_visit_flag_invalid(spark: SparkSession, folder: str) -> DataFrame:
    _, members = _inputs(spark, folder)
    return flag_invalid(_one_batch_staging(spark, folder), members).select("v_id", "require_manual_processing")


def run_visit_flag_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return flag_incomplete(_one_batch_staging(spark, folder)).select("v_id", "require_manual_processing")


def run_visit_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    _, members = _inputs(spark, folder)
    return consolidate(flag_incomplete(flag_invalid(_one_batch_staging(spark, folder), members)))


def run_gym_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return peak_occupancy(run_visit_consolidate(spark, folder))


def run_visit_gym_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """Work the gyms' rules out from the feed, store them, run the visit job by
    the stored rules and count the visits of each gym."""
    raw, members = _inputs(spark, folder)
    path = fresh_path(spark, "gym-rules")
    observed_gyms(raw, members).write.parquet(path)
    gyms = spark.read.parquet(path)
    staged = stage(raw, gyms)
    empty = empty_state(spark, staged.drop("batch_day"))
    fact = run_batches(staged, members, empty.fact, empty.staging, empty.dates).added
    visits = fact.groupBy("gym_code").agg(F.count("*").alias("visits"))
    return gyms.join(visits, "gym_code", "left").select(
        "gym_code", *RULES, F.coalesce("visits", F.lit(0).cast("long")).alias("visits")
    )


def run_visit_measures(spark: SparkSession, folder: str) -> DataFrame:
    _, members = _inputs(spark, folder)
    return measure(run_visit_consolidate(spark, folder), members)


def run_visit_staging_purge(spark: SparkSession, folder: str) -> DataFrame:
    _, members = _inputs(spark, folder)
    staging = flag_incomplete(flag_invalid(_one_batch_staging(spark, folder), members))
    fact = load_facts(spark.createDataFrame([], FACT_SCHEMA), measure(consolidate(staging), members))
    return purge(staging, fact, members).select("v_id", "require_manual_processing")


# ------------------------------------------------------ reference SQL (DuckDB)

_CLOCK_SQL = "([01]?[0-9]|2[0-3]):[0-5][0-9]"
_WHOLE_SQL = "(" + ", ".join(f"'{g}'" for g in WHOLE_VISIT_GYMS) + ")"
_HALF_SQL = "(" + ", ".join(f"'{g}'" for g in HALF_VISIT_GYMS) + ")"


def _secs_sql(c: str) -> str:
    return f"(TRY_CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part({c}, ':', 2) AS INTEGER) * 60)"


_ONE_BATCH_SQL = f"""
staged AS (
    SELECT *, {_secs_sql('time_in')} AS t_in, {_secs_sql('time_out')} AS t_out
    FROM gym_checkins
    WHERE visit_date IS NOT NULL
      AND (time_in IS NULL OR regexp_full_match(time_in, '{_CLOCK_SQL}'))
      AND (time_out IS NULL OR regexp_full_match(time_out, '{_CLOCK_SQL}'))
      AND NOT (coalesce(gym_code IN {_WHOLE_SQL}, false) AND time_in IS NULL)
),
invalid AS (
    SELECT s.*, CASE WHEN m.member_id IS NOT NULL AND (
            (s.gym_code IN {_WHOLE_SQL} AND s.visitor_name IS NOT NULL
             AND s.visitor_name <> m.last_name || ' ' || m.first_name)
         OR (s.gym_code IN {_HALF_SQL} AND s.visitor_name IS NOT NULL
             AND s.visitor_name <> m.first_name || ' ' || m.last_name)
         OR (s.t_in IS NOT NULL AND s.t_out IS NOT NULL AND s.t_out < s.t_in))
        THEN 1 ELSE s.require_manual_processing END AS flag_after_invalid
    FROM staged s LEFT JOIN gym_members m ON m.personal_code = s.personal_code
),
flagged AS (
    SELECT *, CASE WHEN gym_code IN {_WHOLE_SQL} AND time_out IS NULL THEN 1
                   ELSE flag_after_invalid END AS flag
    FROM invalid
),
consolidated AS (
    SELECT visit_date, gym_code, personal_code, t_in AS time_in, t_out AS time_out
    FROM flagged WHERE flag = 0 AND gym_code IN {_WHOLE_SQL}
    UNION ALL
    SELECT visit_date, gym_code, personal_code, max(t_in), max(t_out)
    FROM flagged WHERE flag = 0 AND gym_code IN {_HALF_SQL}
    GROUP BY visit_date, gym_code, personal_code
    HAVING max(t_in) IS NOT NULL AND max(t_out) IS NOT NULL
),
measured AS (
    SELECT c.gym_code, m.member_id, c.visit_date,
           CAST(round((c.time_out - c.time_in) / 60.0) AS INTEGER) AS visit_duration,
           CASE WHEN c.time_in <= {MORNING_UNTIL} THEN 'Morning'
                WHEN c.time_in <= {DAY_UNTIL} THEN 'Day' ELSE 'Evening' END AS day_part
    FROM consolidated c JOIN gym_members m ON m.personal_code = c.personal_code
    WHERE c.gym_code IN {_WHOLE_SQL} OR c.gym_code IN {_HALF_SQL}
)
"""

OBSERVED_DATES_SQL = f"""
WITH {_ONE_BATCH_SQL}
SELECT DISTINCT visit_date AS date_key,
       CAST(day(visit_date) AS INTEGER) AS day_number_of_month,
       CAST(month(visit_date) AS INTEGER) AS month_number_of_year,
       CAST(year(visit_date) AS INTEGER) AS year_number,
       rpad(dayname(visit_date), 9, ' ') AS day_name,
       rpad(monthname(visit_date), 9, ' ') AS month_name
FROM staged
"""

FLAG_INVALID_SQL = f"WITH {_ONE_BATCH_SQL} SELECT v_id, flag_after_invalid AS require_manual_processing FROM invalid"

FLAG_INCOMPLETE_SQL = f"""
WITH {_ONE_BATCH_SQL}
SELECT v_id, CASE WHEN gym_code IN {_WHOLE_SQL} AND time_out IS NULL THEN 1
                  ELSE require_manual_processing END AS require_manual_processing
FROM staged
"""

CONSOLIDATE_SQL = f"WITH {_ONE_BATCH_SQL} SELECT * FROM consolidated"

PEAK_OCCUPANCY_SQL = f"""
WITH {_ONE_BATCH_SQL},
present AS (SELECT DISTINCT * FROM consolidated WHERE time_out > time_in),
at_entry AS (
    SELECT a.gym_code, a.visit_date, a.time_in AS moment, count(*) AS n
    FROM (SELECT DISTINCT gym_code, visit_date, time_in FROM present) a
    JOIN present b ON b.gym_code = a.gym_code AND b.visit_date = a.visit_date
        AND b.time_in <= a.time_in AND b.time_out > a.time_in
    GROUP BY ALL
),
top AS (
    SELECT * FROM at_entry
    QUALIFY row_number() OVER (PARTITION BY gym_code, visit_date ORDER BY n DESC, moment) = 1
)
SELECT gym_code, visit_date, count(*) AS visits, any_value(n) AS peak, any_value(moment) AS peak_from
FROM present JOIN top USING (gym_code, visit_date) GROUP BY gym_code, visit_date
"""

MEASURE_SQL = f"WITH {_ONE_BATCH_SQL} SELECT * FROM measured"

PURGE_SQL = f"""
WITH {_ONE_BATCH_SQL}
SELECT f.v_id, f.flag AS require_manual_processing
FROM flagged f LEFT JOIN gym_members m ON m.personal_code = f.personal_code
WHERE NOT (f.flag = 0 AND m.member_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM measured x
    WHERE x.gym_code = f.gym_code AND x.member_id = m.member_id AND x.visit_date = f.visit_date))
   OR f.flag IS NULL
"""
