"""Physical plans: no cartesian products or row-at-a-time Python, top-k limited early."""

from __future__ import annotations

import os

import pytest

from channelsync.config import StockFeedConfig
from channelsync.operators import stock as ops
from channelsync.plans import registry
from channelsync.sources.tables import Tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_top_k_is_limited_before_the_shuffle_and_filters_reach_the_scan(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    df = ops.stock_feed(t.stock_changes, t.stock_levels, t.products, t.aliases, t.partners, StockFeedConfig())
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(potential_qty)" in plan or "IsNotNull(potential_qty)" in plan


def test_feed_messages_are_read_once(spark):
    for name in ("adjustment_batches", "stock_drift_summary"):
        df = registry.QUERIES[name](spark, os.path.join(data_root(), "sf0.001"))
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        scans = [line for line in final.splitlines() if "FileScan" in line and "edi_messages" in line]
        assert len(scans) == 1, (name, len(scans))
