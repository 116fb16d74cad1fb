"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import os

import duckdb
import pytest

from channelsync.plans import queue
from tests.conftest import data_root

REGIONS = "(VALUES (1,'UK'),(8,'UK'),(10,'UK'),(20,'UK'),(19,'IRE'),(21,'GER')) AS r(warehouse_id, region)"


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("stock_changes", "price_lines", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_changed_products(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    exact = {
        (r, d): (p, m)
        for r, d, p, m in _duck(
            tables_dir,
            f"SELECT region, CAST(date_added AS DATE), COUNT(DISTINCT product_id), COUNT(*) FROM stock_changes c "
            f"JOIN {REGIONS} USING (warehouse_id) WHERE date_added IS NOT NULL GROUP BY 1, 2",
        )
    }
    got = queue.approx_daily_changed_products(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        products, markers = exact[(row.region, row.day)]
        assert row.markers == markers
        assert abs(row.products - products) <= 0.05 * products


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wait_quantiles(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    waits = {}
    for region, wait in _duck(
        tables_dir,
        f"SELECT region, date_diff('microsecond', date_added, TIMESTAMP '2025-01-01') / 3600000000.0 FROM stock_changes "
        f"JOIN {REGIONS} USING (warehouse_id) WHERE date_added IS NOT NULL",
    ):
        waits.setdefault(region, []).append(wait)
    for row in queue.queue_wait_quantiles(spark, tables_dir).collect():
        values = sorted(waits[row.region])
        n = len(values)
        assert row.markers == n
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            rank_lo = sum(v < got for v in values)
            rank_hi = sum(v <= got for v in values)
            target = q * n
            assert rank_lo - 0.01 * n <= target <= rank_hi + 0.01 * n
