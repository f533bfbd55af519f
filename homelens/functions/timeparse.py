"""Strict time parsing and calendar arithmetic on ``timestamp_ntz`` columns.

Every parser here returns null instead of raising, so bad rows can be routed to a
quarantine table rather than failing a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `yyyy-MM-dd HH:mm:ss`, optionally with `T` between date and time.
_READING_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# `yyyy-MM-dd HH:mm:ss` only.
_FULL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A wall clock with one or two digits per field.
_CLOCK = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _matching_timestamp(col: Column, pattern: str) -> Column:
    # try_cast rejects impossible dates such as month 13; the pattern rejects the
    # looser spellings a plain cast would accept (bare dates, missing seconds).
    return F.when(col.rlike(pattern), col.try_cast("timestamp_ntz"))


def reading_timestamp(col: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-ddTHH:mm:ss`; null for anything else."""
    return _matching_timestamp(F.col(col) if isinstance(col, str) else col, _READING_TIME)


def full_timestamp(col: Column | str) -> Column:
    """Parse exactly `yyyy-MM-dd HH:mm:ss`; null for anything else."""
    return _matching_timestamp(F.col(col) if isinstance(col, str) else col, _FULL_TIME)


def clock_seconds(col: Column | str) -> Column:
    """Seconds since midnight of an `H:m:s` clock string, null unless 0-23:0-59:0-59."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.regexp_extract(c, _CLOCK, 1)
    m = F.regexp_extract(c, _CLOCK, 2)
    s = F.regexp_extract(c, _CLOCK, 3)
    hi, mi, si = h.cast("int"), m.cast("int"), s.cast("int")
    valid = c.rlike(_CLOCK) & (hi <= 23) & (mi <= 59) & (si <= 59)
    return F.when(valid, hi * 3600 + mi * 60 + si)


def midnight(ts: Column | str) -> Column:
    """Start of the calendar day of a `timestamp_ntz`, still without zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c).cast("timestamp_ntz")


def seconds_since_midnight(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def hour_index(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00, a zone-free bucket key for sub-grouping."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(c)


def whole_number(col: Column | str) -> Column:
    """An id written as `53` or `53.0` read as INT; null when it is not a whole number."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.try_cast("double")
    # The pattern rejects spellings that a cast accepts, such as `5d`.
    return F.when(c.cast("string").rlike(_NUMBER) & (d == F.floor(d)) & (F.abs(d) < 2147483648), d.cast("int"))
