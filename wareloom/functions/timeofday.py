"""Times of day written as ``H:mm`` or ``HH:mm`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour 0-23 with an optional leading zero, a colon, minute 00-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def is_clock_text(c: Column) -> Column:
    """True when ``c`` is a valid ``H:mm``/``HH:mm`` time; NULL stays NULL."""
    return c.rlike(CLOCK_PATTERN)


def clock_seconds(c: Column) -> Column:
    """Seconds since midnight of an ``H:mm`` text; NULL when not valid."""
    parts = F.split(c, ":")
    secs = parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
    return F.when(is_clock_text(c), secs.cast("int"))


def seconds_of(hours: int, minutes: int = 0) -> int:
    return hours * 3600 + minutes * 60
