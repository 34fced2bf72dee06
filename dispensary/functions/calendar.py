"""Calendar parts of wall-clock timestamps, independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in the order of Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Report order of day names: Monday first.
DAY_NAMES_FROM_MONDAY = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(ts: Column) -> Column:
    """Full English day name of a date or timestamp, e.g. ``Monday``."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES_FROM_SUNDAY])
    return F.element_at(names, F.dayofweek(ts))


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def year_text(ts: Column) -> Column:
    """``yyyy`` text of a timestamp."""
    return F.date_format(ts, "yyyy")


def weekday_order(day: Column) -> Column:
    """Sort key putting Monday..Sunday last, in that order, and other values first."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES_FROM_MONDAY])
    return F.coalesce(F.array_position(names, day), F.lit(0))


def midnight(day) -> Column:
    """Midnight of a ``yyyy-MM-dd`` date (string, date or Column) as ``timestamp_ntz``."""
    c = day if isinstance(day, Column) else F.lit(str(day))
    return c.cast("date").cast("timestamp_ntz")
