"""Parsing the feed's mixed-format date-time text into wall-clock timestamps.

The feed writes hours as ``M/d/yyyy H:mm``, some lines as ISO
``yyyy-MM-dd HH:mm:ss``, some with seconds, and a few as junk.  Formats are
tried in a fixed order and the first that yields a valid calendar time wins:
ISO, then the preferred numeric order, then the other order, each with
seconds, minutes or the date alone.  Parsing is done with one
regular-expression match per layout, one split into numeric parts and
``try_make_timestamp_ntz``, so it is vectorised, needs no time zone and turns
every invalid value into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds stop at 59: a time with second 60 is not a valid one.
# ISO date with optional time; month, day and hour may have one or two digits.
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2})(?::([0-5]\d))?)?$"
# Numeric date with slashes (month and day in either order) and optional time.
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::([0-5]\d))?)?$"


def _part(parts: Column, idx: int, default: int | None = None) -> Column:
    value = F.try_element_at(parts, F.lit(idx)).try_cast("int")
    return F.coalesce(value, F.lit(default)) if default is not None else value


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_datetime(text: Column, day_first: bool) -> Column:
    """Whole-second ``timestamp_ntz`` of a mixed-format date-time string.

    Surrounding blanks are ignored; a date alone means midnight; anything else,
    blank or NULL gives NULL.  Each value is matched against the two layouts
    and split once into its numeric parts; invalid calendar values give NULL.
    """
    s = F.trim(text)
    parts = F.split(s, "[-/: ]")
    iso = F.when(
        s.rlike(ISO_PATTERN),
        _make(_part(parts, 1), _part(parts, 2), _part(parts, 3), _part(parts, 4, 0), _part(parts, 5, 0), _part(parts, 6, 0)),
    )
    first, second, year = _part(parts, 1), _part(parts, 2), _part(parts, 3)
    hh, mi, ss = _part(parts, 4, 0), _part(parts, 5, 0), _part(parts, 6, 0)
    slash = s.rlike(SLASH_PATTERN)
    month_first = F.when(slash, _make(year, first, second, hh, mi, ss))
    day_first_ts = F.when(slash, _make(year, second, first, hh, mi, ss))
    preferred, other = (day_first_ts, month_first) if day_first else (month_first, day_first_ts)
    return F.coalesce(iso, preferred, other)


def duck_parse_datetime(col: str, day_first: bool) -> str:
    """The same parse as DuckDB SQL text (for checking the Spark expression)."""
    s = f"trim({col})"

    def g(p: str, i: int, default: str | None = None) -> str:
        e = f"TRY_CAST(NULLIF(regexp_extract({s}, '{p}', {i}), '') AS INTEGER)"
        return f"coalesce({e}, {default})" if default else e

    def make(y, m, d, h, mi, sec) -> str:
        return (
            f"TRY(make_timestamp(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT), "
            f"CAST({h} AS BIGINT), CAST({mi} AS BIGINT), CAST({sec} AS DOUBLE)))"
        )

    iso = make(*(g(ISO_PATTERN, i) for i in (1, 2, 3)), *(g(ISO_PATTERN, i, "0") for i in (4, 5, 6)))
    a, b, y = (g(SLASH_PATTERN, i) for i in (1, 2, 3))
    h, mi, sec = (g(SLASH_PATTERN, i, "0") for i in (4, 5, 6))
    mf = make(y, a, b, h, mi, sec)
    df = make(y, b, a, h, mi, sec)
    pref, other = (df, mf) if day_first else (mf, df)
    return f"coalesce({iso}, {pref}, {other})"
