"""Date and time expressions.  Results are in UTC whatever the session time
zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day (one or two digits), English three-letter month, four-digit year.
RELEASE_DATE_FORMAT = "d-MMM-yyyy"


def release_date(text: Column) -> Column:
    """'04-Nov-1930' or '4-Nov-1930' as a DATE; blank or unreadable gives NULL."""
    return F.try_to_date(text, RELEASE_DATE_FORMAT)


def epoch_seconds_of_date(date: Column) -> Column:
    """Seconds since 1970-01-01 of the date's 00:00 UTC, as BIGINT."""
    return F.unix_date(date).cast("bigint") * F.lit(86400)


def time_bucket(ts: Column, minutes: int = 10) -> tuple[Column, Column]:
    """(day 'yy-MM-dd', hhmm 'HHmm') in UTC of ``ts`` rounded down to ``minutes``.

    Computed from epoch seconds, so the session time zone does not matter.
    """
    step = minutes * 60
    start = F.floor(F.unix_seconds(ts) / step) * step
    day = F.date_format(F.date_from_unix_date(F.floor(start / 86400).cast("int")), "yy-MM-dd")
    of_day = F.pmod(start, F.lit(86400))
    hhmm = F.format_string("%02d%02d", F.floor(of_day / 3600).cast("int"),
                           F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"))
    return day, hhmm


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``, independent of the session
    time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
