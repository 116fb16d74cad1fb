"""Reconcile job for stock feed messages and its named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.config import DEFAULT_CLOCK, ROUTE_FEED_CHANGED, ROUTE_FEED_FULL, ReconcileConfig
from channelsync.operators import reconcile as ops
from channelsync.operators.outbox import log_envelopes
from channelsync.plans.outputs import commit_run, committed_runs, new_run_id, read_latest, write_run
from channelsync.session import new_work_dir
from channelsync.sources import messages as msg
from channelsync.sources import variants
from channelsync.sources.tables import Tables

ROW_COLUMNS = [
    "message_id", "line_no", "sku", "feed_qty", "target_qty", "current_stock", "delta",
    "variant_id", "inventory_item_id", "status", "error", "batch_no",
]


class Reconciliation:
    """Both reconcile policies over a set of feed messages, built lazily."""

    def __init__(self, t: Tables, cfg: ReconcileConfig = ReconcileConfig(), messages: DataFrame | None = None):
        self.t = t
        self.cfg = cfg
        self.messages = messages if messages is not None else t.edi_messages

    @cached_property
    def feed(self) -> DataFrame:
        return msg.parse_stock_feed(self.messages)

    @cached_property
    def matches(self) -> DataFrame:
        return variants.sku_variant_match(self.t.variant_responses, self.cfg.location)

    @cached_property
    def rows(self) -> DataFrame:
        sellable = ops.account_skus(self.t.price_lines, self.t.products, self.t.partners, self.cfg.account_ref)
        return ops.reconcile(self.feed, self.matches, sellable, self.cfg)

    @cached_property
    def batches(self) -> DataFrame:
        return ops.adjustment_batches(self.rows, self.cfg.location)

    @cached_property
    def outcomes(self) -> DataFrame:
        """What the stored answers tell of the stock adjustments and price documents that were sent."""
        return ops.write_outcomes(self.t.write_responses)

    @cached_property
    def lookups(self) -> DataFrame:
        return variants.lookup_texts(self.t.variant_responses, self.cfg.location)

    @cached_property
    def logs(self) -> DataFrame:
        outcomes = ops.batch_outcomes(self.outcomes)
        return ops.audit_log_detailed(self.messages, self.rows, DEFAULT_CLOCK, outcomes, self.lookups).unionByName(
            ops.audit_log_compact(self.messages, self.rows, DEFAULT_CLOCK, outcomes)
        )


def stored_matches(responses: DataFrame, store: str, location: str) -> DataFrame:
    """The channel's current answer for each SKU, from a table in ``store`` that is brought up to date first.

    Only answers with higher ids than those seen before are read and merged into it.
    """
    spark = responses.sparkSession
    runs, newest = committed_runs(spark, store), responses.agg(F.max("response_id")).first()[0] or 0
    fresh = variants.dated_matches(responses.filter(F.col("response_id") > (runs[-1] if runs else -1)), location)

    def stored(run_id: int) -> DataFrame:
        return spark.read.schema(fresh.schema).parquet(f"{store}/answers/run_id={run_id}")

    if runs and newest <= runs[-1]:
        return stored(runs[-1])
    merged = variants.merged_matches(fresh, stored(runs[-1])) if runs else fresh
    written = write_run(merged, f"{store}/answers", newest)
    commit_run(spark, store, newest)
    return written


def write_reconciliation(
    rec: Reconciliation, out_dir: str, ledger: str | None = None, run_id: int | None = None
) -> dict[str, str]:
    """Write reconciled rows, adjustment batches, audit logs and the logs' envelopes.

    Rows, batches and logs are run logs keyed by feed message, so a replayed message
    replaces its own. Envelopes are numbered after the last message and what other jobs and runs
    reserved in the folder ``ledger``.
    """
    spark = rec.t.spark
    run_id = new_run_id() if run_id is None else run_id
    missing = sorted({ROUTE_FEED_CHANGED, ROUTE_FEED_FULL} - set(rec.cfg.log_routes))
    if missing:
        raise ValueError(f"no log route configured for {missing}")
    paths = {n: f"{out_dir}/{n}" for n in ("rows", "batches", "logs", "envelopes")}
    if run_id in committed_runs(spark, out_dir):
        return paths
    feeds = rec.messages.filter(F.col("route").isin(ROUTE_FEED_CHANGED, ROUTE_FEED_FULL))
    rec.rows = write_run(rec.rows, paths["rows"], run_id)
    write_run(rec.batches, paths["batches"], run_id)
    logs = write_run(rec.logs, paths["logs"], run_id)
    last_id = rec.t.edi_messages.agg(F.max("message_id")).first()[0] or 0
    write_run(log_envelopes(logs, rec.cfg.log_routes, ledger or f"{out_dir}/_ids", last_id), paths["envelopes"], run_id)
    commit_run(spark, out_dir, run_id, feeds)
    return paths


def _rec(spark: SparkSession, tables_dir: str) -> Reconciliation:
    return Reconciliation(Tables(spark, tables_dir))


def _reconciled(spark: SparkSession, tables_dir: str, route: str) -> dict[str, DataFrame]:
    """Run the reconcile job over one route's messages; the rows and logs that it wrote."""
    t = Tables(spark, tables_dir)
    rec = Reconciliation(t, messages=t.edi_messages.filter(F.col("route") == route))
    paths = write_reconciliation(rec, new_work_dir(spark, route))
    return {
        "rows": read_latest(spark, paths["rows"], rec.rows.schema),
        "logs": read_latest(spark, paths["logs"], rec.logs.schema),
    }


def parse_stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.parse_stock_feed(Tables(spark, tables_dir).edi_messages).drop("received_at")


def reconcile_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over changed-only feeds and return the rows it wrote."""
    return _reconciled(spark, tables_dir, ROUTE_FEED_CHANGED)["rows"].select(*ROW_COLUMNS)


def reconcile_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over full feeds and return the rows it wrote."""
    return _reconciled(spark, tables_dir, ROUTE_FEED_FULL)["rows"].select(*[c for c in ROW_COLUMNS if c != "target_qty"])


def adjustment_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rec(spark, tables_dir).batches


def audit_log_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over changed-only feeds and return the logs it wrote."""
    return _reconciled(spark, tables_dir, ROUTE_FEED_CHANGED)["logs"]


def audit_log_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over full feeds and return the logs it wrote."""
    return _reconciled(spark, tables_dir, ROUTE_FEED_FULL)["logs"]


def stock_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stock_drift_summary(_rec(spark, tables_dir).rows)


def classify_write_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored answer to a write, labelled as success or with the error's text."""
    return ops.classify_write_responses(Tables(spark, tables_dir).write_responses)


def message_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of one stock feed run's messages followed by the reconcile audit logs."""
    from channelsync.plans.stock import run_stock_feed

    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "message_outbox")
    feed_paths = run_stock_feed(spark, t, f"{work}/feed", ledger=f"{work}/ids")
    rec_paths = write_reconciliation(Reconciliation(t), f"{work}/reconcile", f"{work}/ids")
    return spark.read.parquet(feed_paths["envelopes"]).unionByName(spark.read.parquet(rec_paths["envelopes"]).drop("run_id"))
