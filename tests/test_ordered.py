"""Distributed numbering helpers against pandas on a skewed input."""

from __future__ import annotations

import random

from channelsync.functions.ordered import max_before, next_at_or_after, positions_within, running_totals


def test_positions_within_skewed_groups(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 20)}", f"k{rng.randint(0, 10**9):09d}") for _ in range(5000)]
    rows = list({r for r in rows})
    df = spark.createDataFrame(rows, "grp string, key string")
    got = {(r.grp, r.key): r.pos for r in positions_within(df, ["grp"], ["key"], "pos", partitions=7).collect()}
    want = {}
    for grp in {g for g, _ in rows}:
        for i, key in enumerate(sorted(k for g, k in rows if g == grp)):
            want[(grp, key)] = i
    assert got == want


def test_max_before(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = {r.id: r.prior for r in max_before(df, "id", "v", "prior", partitions=5).collect()}
    best = None
    for i, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_next_at_or_after_matches_scan(spark):
    import datetime as dt

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    keys = [1] * 30 + [2, 3, 4]
    probes = [(rng.choice(keys), base + dt.timedelta(hours=rng.randint(0, 500))) for _ in range(400)]
    events = [(rng.choice(keys), base + dt.timedelta(hours=rng.randint(0, 500))) for _ in range(300)]
    events += [(k, t) for k, t in probes[:20]] + [(1, None)]
    pdf = spark.createDataFrame(probes, "k bigint, t timestamp_ntz")
    edf = spark.createDataFrame(events, "k bigint, due timestamp_ntz")
    got = {(r.k, r.t): r.nxt for r in next_at_or_after(pdf, edf, "k", "t", "due", "nxt", partitions=6).collect()}
    for k, t in set(probes):
        later = [e for kk, e in events if kk == k and e is not None and e >= t]
        assert got[(k, t)] == (min(later) if later else None)
    assert len(got) == len(set(probes))


def test_positions_consistent_when_branches_read_different_columns(spark):
    from pyspark.sql import functions as F

    rng = random.Random(5)
    rows = [(i % 3, rng.randint(0, 10**9), i, f"payload-{i}") for i in range(200_000)]
    df = spark.createDataFrame(rows, "grp int, key bigint, uid bigint, payload string")
    numbered = positions_within(df, ["grp"], ["key", "uid"], "pos", partitions=16)
    first = numbered.filter(F.col("pos") < 5000).groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.max("pos").alias("top"), F.count_distinct("payload").alias("payloads")
    )
    assert sorted((r.grp, r.n, r.top, r.payloads) for r in first.collect()) == [(g, 5000, 4999, 5000) for g in range(3)]
    want = {}
    for g in range(3):
        for i, (_, _, uid, _) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[uid] = i
    got = {r.uid: r.pos for r in numbered.select("uid", "pos").collect()}
    assert got == want


def test_running_totals_of_skewed_groups(spark):
    rng = random.Random(13)
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 9), i, rng.randint(-5, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp int, at int, n int")
    got = {r.at: r.so_far for r in running_totals(df, ["grp"], ["at"], {"so_far": "n"}, partitions=7).collect()}
    sums = {}
    for grp, at, n in rows:
        sums[grp] = sums.get(grp, 0) + n
        assert got[at] == sums[grp]
    assert len(got) == len(rows)
