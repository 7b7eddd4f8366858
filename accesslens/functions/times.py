"""Event-time expressions.

Request times are ISO-8601 texts. Senders are not consistent: the fraction has
0 to 7 (or more) digits, the separator is 'T' or a space, and the zone is 'Z',
an offset or missing. Anything else (epoch digits, US dates, impossible dates)
is not an instant. All work stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions._util import as_col

# Accepted shape of a request time: date, 'T' or space, clock, an optional
# fraction of any length, an optional zone ('Z' or +hh:mm / -hh:mm).
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def event_time(time: Column | str) -> Column:
    """Parse a request time into a timestamp, NULL when it is no instant.

    A missing zone means UTC, independent of the session time zone. The
    fraction is cut (not rounded) to microseconds. Calendar and clock values
    are validated, so 2026-02-30 or 24:00:00 give NULL.
    """
    t = as_col(time)
    # The pattern is anchored with '$', which Java also lets match before a
    # final line break; rule out any line break explicitly.
    shaped = t.rlike(ISO_TIME_REGEX) & ~t.contains("\n")
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(shaped, zoned.try_cast("timestamp"))


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to its hour."""
    return F.date_trunc("hour", as_col(ts))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(as_col(ts))
