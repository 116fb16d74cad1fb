"""Scheduled runs of a drained queue against runs made one after another."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from channelsync.operators.drain import drain_schedule
from channelsync.session import new_work_dir

SCHEMA = "feed string, product_id long, region string, default_code string, date_added timestamp_ntz"


def one_by_one(rows, k):
    """Each run sends the k oldest rows left; then its products are gone from the regions of their rows."""
    sent = set()
    for feed in {r[0] for r in rows}:
        left = sorted((r for r in rows if r[0] == feed), key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[1], r[2], r[3] is None, r[3] or ""))
        run_no = 0
        while left:
            run_no += 1
            sent |= {(run_no, *r) for r in left[:k]}
            gone = {(r[1], r[2]) for r in left[:k]}
            left = [r for r in left if (r[1], r[2]) not in gone]
    return sent


@pytest.mark.parametrize("k, block_runs, products, size", [(5, 2, 60, 400), (3, 1, 100, 400), (1, 3, 30, 100), (1000, 64, 40, 200), (7, 4, 3, 300)])
def test_same_runs_as_one_after_another(spark, k, block_runs, products, size):
    """Products with few and with very many changes, two names or none, undated changes, and two feeds."""
    rng = random.Random(k)
    rows = set()
    for _ in range(size):
        product = min(rng.randint(0, products), rng.randint(0, products))
        feed, region = rng.choice([("A", "a"), ("A", "b"), ("B", "c")])
        day = rng.choice([None, *(dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(40))])
        rows |= {(feed, product, region, name, day) for name in ([None] if product % 5 == 0 else ["x", "y"][: 1 + product % 2])}
    got = drain_schedule(spark.createDataFrame(sorted(rows, key=str), SCHEMA), k, new_work_dir(spark, "drain"), block_runs).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == one_by_one(rows, k)


def test_an_empty_queue_sends_nothing(spark):
    assert drain_schedule(spark.createDataFrame([], SCHEMA), 5, new_work_dir(spark, "drain")).isEmpty()
