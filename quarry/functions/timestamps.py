"""Time expressions on ``timestamp_ntz`` values that never consult a time zone.

Spark's ``date_trunc`` returns a session-zone timestamp, so truncating a
UTC wall-clock value through it can shift hours in a session whose zone has
daylight-saving changes.  These helpers build the result from the value's own
fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The start of the hour holding ``ts``, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_of(ts: Column) -> Column:
    """The calendar date of ``ts``."""
    return ts.cast("date")


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def seconds_of(ts: Column) -> Column:
    """Whole seconds from 1970 to ``ts``."""
    return F.timestamp_diff("SECOND", _epoch(), ts)


def from_seconds(seconds: Column) -> Column:
    """The ``timestamp_ntz`` so many seconds after 1970."""
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
