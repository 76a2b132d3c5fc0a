"""Zone-independent arithmetic on zone-less (timestamp_ntz) times.

Event times are wall-clock values with no zone. Some Spark functions on
timestamp_ntz go through the session time zone, which moves wall-clock times
that fall in a daylight-saving gap. These helpers only read a time's fields
and rebuild it explicitly, so they give the same answer in every session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time."""
    return F.unix_micros(ntz_as_utc_instant(ts))


def hour_start(ts: Column) -> Column:
    """A zone-less time cut down to the whole hour of its wall clock."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def ntz_as_utc_instant(ts: Column) -> Column:
    """A zone-less time as the instant it names in UTC (timestamp type).

    Watermarks need an instant-typed column; reading the wall clock as UTC
    keeps window boundaries where they are for zone-less times.
    """
    return F.make_timestamp_ltz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC"),
    )


def utc_instant_as_ntz(ts: Column) -> Column:
    """An instant as the zone-less UTC wall-clock time (inverse of the above)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
