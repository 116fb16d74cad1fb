"""The feed message body equals what Spark's CSV writer produces for the same rows."""

from __future__ import annotations

import glob
import os

from channelsync.plans.stock import run_stock_feed
from channelsync.session import new_work_dir
from channelsync.sources.tables import Tables
from tests.conftest import data_root


def test_body_equals_csv_writer_output(spark):
    tables = Tables(spark, os.path.join(data_root(), "odd"))
    paths = run_stock_feed(spark, tables, new_work_dir(spark, "feed_files_test"))
    bodies = {r.feed: r.body for r in spark.read.parquet(paths["bodies"]).collect()}
    folder = paths["files"].removeprefix("file:")
    for feed, body in bodies.items():
        parts = sorted(glob.glob(f"{folder}/feed={feed}/*.csv"))
        text = "".join(open(p, newline="", encoding="utf-8").read() for p in parts)
        assert text == body
    assert bodies
