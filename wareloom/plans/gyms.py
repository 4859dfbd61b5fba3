"""How each gym reports its visits, as a table of rules.

``sends`` says whether a gym sends whole visits (``whole``) or an in and an out
row (``halves``), ``name_order`` how it writes visitors (``last first`` or
``first last``).  The visit job joins this table, so a new gym needs a row and no
code.  :func:`listed_gyms` has the gyms of the chain's register,
:func:`observed_gyms` works the rules out from the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GYM_SCHEMA = "gym_code string, sends string, name_order string"
RULES = ("sends", "name_order")

WHOLE_VISIT_GYMS = tuple(f"TS-{i:03d}" for i in range(1, 13))
HALF_VISIT_GYMS = tuple(f"SC-{i:03d}" for i in range(1, 19))


def listed_gyms(spark: SparkSession) -> DataFrame:
    """The gyms of the register with their rules."""
    rows = [(g, "whole", "last first") for g in WHOLE_VISIT_GYMS] + [(g, "halves", "first last") for g in HALF_VISIT_GYMS]
    return spark.createDataFrame(rows, GYM_SCHEMA)


def _more(a: Column, b: Column, if_a: str, if_b: str) -> Column:
    """The name of the larger count, NULL for a tie."""
    return F.when(a > b, if_a).when(a < b, if_b)


def observed_gyms(checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Rules of every gym in the feed, by the majority of its rows.

    Rows with both times speak for whole visits, rows with one for halves; names
    of known members speak for the order they equal.  A tie gives NULL."""
    people = members.select(
        "personal_code",
        F.concat("last_name", F.lit(" "), "first_name").alias("_last_first"),
        F.concat("first_name", F.lit(" "), "last_name").alias("_first_last"),
    )
    both = F.col("time_in").isNotNull() & F.col("time_out").isNotNull()
    one = F.col("time_in").isNotNull() != F.col("time_out").isNotNull()
    name = F.col("visitor_name")
    return (
        checkins.where("gym_code is not null")
        .join(people, "personal_code", "left")
        .groupBy("gym_code")
        .agg(
            _more(F.count_if(both), F.count_if(one), "whole", "halves").alias("sends"),
            _more(
                F.count_if(name == F.col("_last_first")), F.count_if(name == F.col("_first_last")), "last first", "first last"
            ).alias("name_order"),
        )
    )


def with_rules(rows: DataFrame, gyms: DataFrame) -> DataFrame:
    """``rows`` with the rules of their gym; NULL for gyms that are unknown or
    have a rule missing.

    There is one rule row for each gym, so the rules go to the check-ins: dealt by
    gym, all check-ins of a busy gym would be sorted in one task."""
    known = gyms.where("sends is not null and name_order is not null").select("gym_code", *RULES)
    return rows.join(F.broadcast(known), "gym_code", "left").select(*rows.columns, *RULES)
