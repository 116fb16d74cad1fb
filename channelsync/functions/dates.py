"""Date arithmetic of the order promise, as closed-form column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with the literal UTC offset the channel sends; the zone is dropped.
REQUESTED_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\+00:00$"


def apply_cutoff(ts: Column, cutoff: dt.time) -> Column:
    """One calendar day later when the time of day is strictly after the cutoff."""
    cut = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts),
        F.lit(cutoff.hour), F.lit(cutoff.minute), F.lit(cutoff.second),
    )
    return F.when(ts > cut, F.timestamp_add("DAY", F.lit(1), ts)).otherwise(ts)


def add_business_days(ts: Column, days: Column) -> Column:
    """Advance ``days`` weekdays (Monday to Friday) from ``ts``, keeping the time of day.

    With w the weekday of the start (Monday = 0) and n >= 1 the calendar days added are
    n + 2 * floor((min(w, 4) + n) / 5) - max(w - 4, 0): every fifth counted day crosses
    a weekend, and a weekend start first moves to Monday.
    """
    w = F.weekday(ts)
    calendar = (
        days
        + F.lit(2) * F.floor((F.least(w, F.lit(4)) + days) / F.lit(5))
        - F.greatest(w - F.lit(4), F.lit(0))
    ).cast("int")
    return F.when(days <= 0, ts).otherwise(F.timestamp_add("DAY", calendar, ts))


def parse_requested_date(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` as a zone-free timestamp, else null."""
    parts = [F.regexp_extract(text, REQUESTED_DATE_PATTERN, i) for i in range(1, 7)]
    ok = F.coalesce(text.rlike(REQUESTED_DATE_PATTERN), F.lit(False))
    stamp = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts])
    return F.when(ok, stamp)


def hours_between(start: Column, end: Column) -> Column:
    """Exact hours from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


# Plain ``yyyy-MM-dd HH:mm:ss`` as written in feed files.
PLAIN_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_plain_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-free timestamp, else null; independent of the session zone."""
    parts = [F.regexp_extract(text, PLAIN_TIMESTAMP_PATTERN, i) for i in range(1, 7)]
    ok = F.coalesce(text.rlike(PLAIN_TIMESTAMP_PATTERN), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(*[p.cast("int") for p in parts]))
