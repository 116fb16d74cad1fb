"""Promise date arithmetic against day-by-day counting."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelsync.functions.dates import add_business_days, apply_cutoff


def count_weekdays(start: dt.datetime, days: int) -> dt.datetime:
    current, counted = start, 0
    while counted < days:
        current += dt.timedelta(days=1)
        if current.weekday() < 5:
            counted += 1
    return current


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)), st.integers(0, 30)), min_size=50, max_size=200))
def test_business_days_match_counting(spark, cases):
    df = spark.createDataFrame(cases, "ts timestamp_ntz, n int")
    got = df.select("ts", "n", add_business_days(F.col("ts"), F.col("n")).alias("out")).collect()
    for row in got:
        assert row.out == count_weekdays(row.ts, row.n), (row.ts, row.n)


def test_cutoff_and_examples(spark):
    rows = [
        (dt.datetime(2024, 1, 4, 16, 30, 0), 1, dt.datetime(2024, 1, 5, 16, 30, 0)),
        (dt.datetime(2024, 1, 4, 16, 30, 1), 1, dt.datetime(2024, 1, 8, 16, 30, 1)),
        (dt.datetime(2024, 1, 6, 10, 0, 0), 7, dt.datetime(2024, 1, 16, 10, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, n int, want timestamp_ntz")
    start = apply_cutoff(F.col("ts"), dt.time(16, 30))
    out = df.select(add_business_days(start, F.col("n")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in out)
