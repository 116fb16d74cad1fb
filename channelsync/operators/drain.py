"""Which of repeated feed runs sends each row when a change queue is drained.

A run sends the ``k`` oldest rows of a feed that are left, and then every marker of a sent product in the
row's region is gone, so the product's later rows there vanish. Where a run ends thus depends on
where it began. To find all runs without going through the queue in one task:

1. Products of a region are numbered by their oldest row. Every run begins with such a row, and the run
   that begins with product ``g`` sends rows of products from ``g`` on only, in order, until it has ``k``.
2. Tasks take blocks of products and work out, for each one that a run might begin with, where that run
   ends and so which product the next one begins with, and where the chain of runs leaves the block.
3. Joins that double the number of blocks skipped each time find where the real chain enters each block.
4. Tasks follow the chain through their block, and rows are matched with the run that sends them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelsync.functions.ordered import positions_within, running_totals
from channelsync.session import materialize

BLOCK_RUNS = 64  # a block holds this many times ``k`` products
PRODUCT = ["feed", "product_id", "region"]
HOP = "feed string, block long, begin long, next long, last_place long, exit long, runs long"


def sendable_rows(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` of feeds with their ``place`` in feed order, the number ``turn`` of their product, and
    ``reached``, that of the last product to appear up to them; without those that no run can send.

    A run that sends a product's later row has begun no later than the product, so fewer than ``k``
    products, and fewer than ``k`` rows of its own product, stand between the first row and that one.
    """
    keyed = rows.withColumns({"__undated": F.col("date_added").isNull(), "__unnamed": F.col("default_code").isNull()})
    order = ["__undated", "date_added", "product_id", "region", "__unnamed", "default_code"]
    placed = positions_within(keyed, ["feed"], order, "place").drop("__undated", "__unnamed")
    firsts = placed.groupBy(*PRODUCT).agg(F.min("place").alias("__first"))
    turns = positions_within(firsts, ["feed"], ["__first"], "turn")
    early = placed.withColumn("__nth", F.row_number().over(Window.partitionBy(*PRODUCT).orderBy("place"))).filter(F.col("__nth") <= k)
    marked = early.join(turns, PRODUCT).withColumn("__new", (F.col("place") == F.col("__first")).cast("long"))
    reached = running_totals(marked, ["feed"], ["place"], {"reached": "__new"}).withColumn("reached", F.col("reached") - 1)
    return reached.filter(F.col("reached") - F.col("turn") < k).drop("__nth", "__first", "__new")


def _hops(k: int, size: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each product of a block, the run that would begin with it."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        feed, block = (v.as_py() for v in key)
        table = table.sort_by("place")
        turn, reached, place = (table[c].to_pylist() for c in ("turn", "reached", "place"))
        low, high = block * size, min((block + 1) * size, max(turn) + 1)
        sent, at, held = 0, 0, dict.fromkeys(range(low, max(turn) + 1), 0)
        found = []
        for begin in range(low, high):
            while sent < k and at < len(turn):
                if turn[at] >= begin:
                    held[turn[at]] += 1
                    sent, last = sent + 1, at
                at += 1
            found.append((begin, reached[last] + 1, place[last]))
            sent -= held[begin]
        begins, nexts, lasts = map(np.array, zip(*found))
        exits, runs = nexts.copy(), np.ones_like(nexts)
        for i in reversed(range(len(found))):
            if nexts[i] < high:
                exits[i], runs[i] = exits[nexts[i] - low], runs[nexts[i] - low] + 1
        columns = [[feed] * len(found), np.full(len(found), block), begins, nexts, lasts, exits, runs]
        return pa.table(columns, names=[c.split()[0] for c in HOP.split(", ")])

    return run


def _chain(key: tuple, table: pa.Table) -> pa.Table:
    """The real runs of a block, from the one that enters it."""
    hops = {b: (n, last) for b, n, last in zip(*(table[c].to_pylist() for c in ("begin", "next", "last_place")))}
    begin, run_no = table["entry"][0].as_py(), table["before"][0].as_py()
    found = []
    while begin in hops:
        run_no += 1
        found.append((key[0].as_py(), begin, *hops[begin], run_no))
        begin = hops[begin][0]
    return pa.table([pa.array(c) for c in zip(*found)], names=["feed", "begin", "next", "last_place", "run_no"])


def drain_schedule(rows: DataFrame, k: int, work_dir: str, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """The rows that repeated runs of ``k`` rows a feed send, each with its ``run_no`` from 1.

    ``rows`` are those of ``regional_stock`` with their ``feed``; no region may be in two feeds.
    """
    size = k * block_runs
    sendable = materialize(sendable_rows(rows, k), f"{work_dir}/sendable")
    # A row matters to runs that begin with its own product or up to k products before the last one reached.
    blocks = F.sequence(F.floor(F.greatest(F.col("reached") - k + 1, F.lit(0)) / size), F.floor(F.col("turn") / size))
    dealt = sendable.select("feed", "turn", "reached", "place", F.explode(blocks).alias("block"))
    hops = materialize(dealt.groupBy("feed", "block").applyInArrow(_hops(k, size), HOP), f"{work_dir}/hops")

    entries = hops.filter("begin = 0").select("feed", F.lit(0).cast("long").alias("entry"), F.lit(0).cast("long").alias("before"))
    skips = hops.filter(F.col("begin") % size < k).select("feed", F.col("begin").alias("entry"), "exit", "runs")
    begins, step = skips.select("feed", "entry"), 0
    while True:
        further = entries.join(skips, ["feed", "entry"]).select("feed", F.col("exit").alias("entry"), (F.col("before") + F.col("runs")).alias("before"))
        further = materialize(further.join(begins, ["feed", "entry"], "left_semi"), f"{work_dir}/entries-{step}")
        if further.isEmpty():
            break
        entries = entries.unionByName(further)
        after = skips.select("feed", F.col("entry").alias("exit"), F.col("exit").alias("__exit"), F.col("runs").alias("__runs"))
        twice = skips.join(after, ["feed", "exit"]).select("feed", "entry", F.col("__exit").alias("exit"), (F.col("runs") + F.col("__runs")).alias("runs"))
        skips = materialize(twice, f"{work_dir}/skips-{step}")
        step += 1

    entered = hops.join(entries.withColumn("block", F.floor(F.col("entry") / size)), ["feed", "block"])
    runs = entered.groupBy("feed", "block").applyInArrow(_chain, "feed string, begin long, next long, last_place long, run_no long")
    turns = runs.select("feed", "run_no", "last_place", F.explode(F.sequence("begin", F.col("next") - 1)).alias("turn"))
    sent = sendable.join(turns, ["feed", "turn"]).filter(F.col("place") <= F.col("last_place"))
    return sent.select(F.col("run_no").cast("int"), *rows.columns)
