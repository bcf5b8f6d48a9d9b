"""Zone-free arithmetic on wall-clock (timestamp_ntz) times.

Spark's timestamp differences go through the session time zone, so a
daylight-saving change would stretch or shrink a duration.  These helpers read
the wall-clock fields and place them on a fixed UTC scale, so results never
depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, ignoring any zone."""
    t = _col(c)
    seconds = F.date_part(F.lit("SECOND"), t)
    utc = F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                           seconds, F.lit("UTC"))
    return F.unix_micros(utc)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed seconds (with fraction) from ``start`` to ``end``, wall clock."""
    return (epoch_micros(end) - epoch_micros(start)) / 1e6


def epoch_millis(c: Column | str) -> Column:
    """Whole milliseconds from the epoch to a wall-clock time."""
    return F.floor(epoch_micros(c) / 1000).cast("bigint")
