"""The stock feed job and its named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.config import StockFeedConfig
from channelsync.operators import stock as ops
from channelsync.operators.drain import drain_schedule
from channelsync.operators.outbox import feed_envelopes
from channelsync.plans.outputs import commit_run, committed_runs, write_run
from channelsync.session import new_work_dir
from channelsync.sources.tables import Tables


def _feed_inputs(t: Tables):
    return t.stock_changes, t.stock_levels, t.products, t.aliases, t.partners


def run_stock_feed(
    spark: SparkSession, t: Tables, out_dir: str, cfg: StockFeedConfig = StockFeedConfig(), ledger: str | None = None
) -> dict[str, str]:
    """One feed run: write the sent rows, the feed messages and the remaining queue.

    The queue that was read is never modified; the remaining queue is a new snapshot.
    Jobs that are given the same ``ledger`` folder never number two messages alike.
    Returns the folder of each output.
    """
    changes, stock, products, aliases, partners = _feed_inputs(t)
    paths = {
        "feed": f"{out_dir}/feed_rows",
        "bodies": f"{out_dir}/feed_bodies",
        "envelopes": f"{out_dir}/feed_envelopes",
        "remaining": f"{out_dir}/remaining_queue",
        "files": f"{out_dir}/feed_files",
    }
    sent = ops.stock_feed(changes, stock, products, aliases, partners, cfg)
    sent.write.mode("overwrite").parquet(paths["feed"])
    written = spark.read.parquet(paths["feed"])
    ops.write_feed_files(written, paths["files"])
    bodies = ops.stock_feed_bodies(written)
    bodies.write.mode("overwrite").parquet(paths["bodies"])
    last_id = t.edi_messages.agg(F.max("message_id")).first()[0] or 0
    feed_envelopes(spark.read.parquet(paths["bodies"]), cfg, ledger or f"{out_dir}/_ids", last_id).write.mode("overwrite").parquet(
        paths["envelopes"]
    )
    remaining = ops.acknowledge(changes, written, ops.warehouse_regions(spark, cfg))
    remaining.write.mode("overwrite").parquet(paths["remaining"])
    return paths


def write_drain(t: Tables, changes: DataFrame, out_dir: str, run_id: int, cfg: StockFeedConfig = StockFeedConfig()) -> dict[str, str]:
    """Run the feed over ``changes`` until nothing more can be sent.

    Writes the rows and messages of all runs, and the remaining queue as a new snapshot. Markers that
    no run can send stay in it. The outputs count once the run's record is written (see ``outputs``).
    """
    spark = t.spark
    paths = {name: f"{out_dir}/{name}" for name in ("feed", "bodies", "remaining")}
    if run_id in committed_runs(spark, out_dir):
        return paths
    covered = [region for _, region in cfg.feed_rows()]
    if len(covered) > len(set(covered)):
        raise ValueError("a region can't be drained by two feeds")
    regions = ops.warehouse_regions(spark, cfg)
    rows = ops.regional_stock(changes, t.stock_levels, t.products, t.aliases, t.partners, regions, cfg.channel_ref)
    rows = rows.join(ops.feed_regions(spark, cfg), "region").select("feed", *ops.FEED_COLUMNS)
    sent = write_run(drain_schedule(rows, cfg.k, f"{out_dir}/_stages/run_id={run_id}"), paths["feed"], run_id)
    write_run(ops.stock_feed_bodies(sent, ("run_no", "feed")), paths["bodies"], run_id)
    write_run(ops.acknowledge(changes, sent, regions, one_run=False), paths["remaining"], run_id)
    commit_run(spark, out_dir, run_id)
    return paths


# Named queries -------------------------------------------------------------------------


def pending_region_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.pending_region_changes(t.stock_changes, ops.warehouse_regions(spark, StockFeedConfig()))


def channel_sku_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.channel_sku_map(t.products, t.aliases, t.partners, StockFeedConfig().channel_ref)


def regional_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cfg = StockFeedConfig()
    return ops.regional_stock(
        *_feed_inputs(t), ops.warehouse_regions(spark, cfg), cfg.channel_ref
    )


def stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed job once and return the rows it sent."""
    paths = run_stock_feed(spark, Tables(spark, tables_dir), new_work_dir(spark, "stock_feed"))
    return spark.read.parquet(paths["feed"])


def stock_queue_remaining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed job once and return the new queue snapshot it wrote."""
    paths = run_stock_feed(spark, Tables(spark, tables_dir), new_work_dir(spark, "stock_queue"))
    return spark.read.parquet(paths["remaining"]).select("change_id", "product_id", "warehouse_id", "date_added")


def stock_feed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_stock_feed(spark, Tables(spark, tables_dir), new_work_dir(spark, "stock_bodies"))
    return spark.read.parquet(paths["bodies"])


def queue_drain_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the whole queue and return the rows sent, each with the run that sends it."""
    t = Tables(spark, tables_dir)
    paths = write_drain(t, t.stock_changes, new_work_dir(spark, "drain"), 0)
    return spark.read.parquet(f"{paths['feed']}/run_id=0")
