"""Queue and message-traffic statistics as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelsync.config import DEFAULT_CLOCK, StockFeedConfig
from channelsync.operators import queue as ops
from channelsync.operators.stock import feed_regions, warehouse_regions
from channelsync.sources.tables import Tables


def queue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.queue_backlog(t.stock_changes, warehouse_regions(spark, StockFeedConfig()), DEFAULT_CLOCK)


def stuck_queue_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cfg = StockFeedConfig()
    return ops.stuck_queue_markers(
        t.stock_changes, t.stock_levels, t.products, warehouse_regions(spark, cfg), feed_regions(spark, cfg)
    )


def hot_products_by_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.hot_products_by_changes(t.stock_changes, warehouse_regions(spark, StockFeedConfig()))


def approx_daily_changed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.approx_daily_changed_products(t.stock_changes, warehouse_regions(spark, StockFeedConfig()))


def queue_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.queue_wait_quantiles(t.stock_changes, warehouse_regions(spark, StockFeedConfig()), DEFAULT_CLOCK)


def edi_message_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.edi_message_inventory(Tables(spark, tables_dir).edi_messages)
