"""Streaming jobs over arriving integration messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelsync.config import (
    ROUTE_FEED_CHANGED,
    ROUTE_FEED_FULL,
    ROUTE_ORDERS,
    ROUTE_PRICE_REQUEST,
)
from channelsync.operators import payments as pay_ops
from channelsync.operators import reconcile as rec_ops
from channelsync.operators.stock import FEED_COLUMNS
from channelsync.plans.orders import stored_order_schema, write_import
from channelsync.plans.outputs import commit_run, committed_rows, committed_runs, processed_messages, read_latest, write_run
from channelsync.plans.payments import write_payments
from channelsync.plans.pricing import PricePublication, read_outbox, write_publication
from channelsync.plans.reconcile import Reconciliation, stored_matches, write_reconciliation
from channelsync.plans.stock import write_drain
from channelsync.session import materialize, new_work_dir
from channelsync.sources import messages as msg
from channelsync.sources.tables import Tables, read_table
from channelsync.streaming.common import run_available, table_stream


def stream_orders_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
    processing_time: str | None = None,
) -> str:
    """Import orders as order messages arrive.

    The duplicate rule spans all batches: each is imported beside what the earlier ones
    stored. The batch id is the run id, so a re-run batch overwrites what it wrote before.
    """
    t = Tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.filter(F.col("route") == ROUTE_ORDERS).persist()
        if not messages.isEmpty():
            write_import(t, out_dir, messages, batch_id)
        messages.unpersist()

    stream = table_stream(spark, tables_dir, "edi_messages", max_files, arrivals_dir)
    run_available(stream, handle, f"{out_dir}/_checkpoint", "orders", processing_time)
    return f"{out_dir}/orders"


def stream_payments_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
    processing_time: str | None = None,
) -> str:
    """Record payments as payment messages arrive; each message's rows are replaced on replay."""
    t = Tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_payments(spark, t, out_dir, batch, batch_id)

    stream = table_stream(spark, tables_dir, "edi_messages", max_files, arrivals_dir)
    run_available(stream, handle, f"{out_dir}/_checkpoint", "payments", processing_time)
    return f"{out_dir}/payments"


def stream_prices_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
    processing_time: str | None = None,
) -> str:
    """Publish price documents per arriving price request; replays replace their rows.

    Returns the outbox's folder, for ``read_outbox``.
    """
    t = Tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.filter(F.col("route") == ROUTE_PRICE_REQUEST)
        if not requests.isEmpty():
            write_publication(PricePublication(t, messages=requests), out_dir, batch_id)

    stream = table_stream(spark, tables_dir, "edi_messages", max_files, arrivals_dir)
    run_available(stream, handle, f"{out_dir}/_checkpoint", "prices", processing_time)
    return out_dir


def stream_reconcile_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
    processing_time: str | None = None,
) -> str:
    """Reconcile each arriving feed message by its route's policy.

    The channel's answers are kept as one row for each SKU, so a batch reads only those that are new.
    """
    t = Tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds = batch.filter(F.col("route").isin(ROUTE_FEED_CHANGED, ROUTE_FEED_FULL))
        if not feeds.isEmpty():
            rec = Reconciliation(t, messages=feeds)
            rec.matches = stored_matches(read_table(spark, tables_dir, "variant_responses"), f"{out_dir}/_answers", rec.cfg.location)
            rec.lookups = rec.matches.select("sku", "query", "response")
            write_reconciliation(rec, out_dir, run_id=batch_id)

    stream = table_stream(spark, tables_dir, "edi_messages", max_files, arrivals_dir)
    run_available(stream, handle, f"{out_dir}/_checkpoint", "reconcile", processing_time)
    return f"{out_dir}/rows"


def stream_stock_feed_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    max_files: int | None = None,
    arrivals_dir: str | None = None,
    processing_time: str | None = None,
) -> str:
    """Drain the change queue as markers arrive.

    Each batch sends all that can be sent of the new markers and those that the last finished batch
    left, and stores what is left now. A batch that was finished isn't repeated after a restart.
    """
    t = Tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [run for run in committed_runs(spark, out_dir) if run < batch_id]
        if earlier:
            batch = spark.read.schema(batch.schema).parquet(f"{out_dir}/remaining/run_id={earlier[-1]}").unionByName(batch)
        write_drain(t, batch, out_dir, batch_id)

    stream = table_stream(spark, tables_dir, "stock_changes", max_files, arrivals_dir)
    run_available(stream, handle, f"{out_dir}/_checkpoint", "stock feed", processing_time)
    return f"{out_dir}/feed"


WRITE = "kind string, message_id long, key string"


def stream_outcomes_job(
    spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None, processing_time: str | None = None
) -> DataFrame:
    """Follow what is sent to the channel until its answer arrives, in either order and however late.

    Messages and answers are read as one stream. Writes, and what each batch's answers tell of them, are
    stored; both can be put together at any time. Audit logs are written for new feed messages and again
    for those whose batches got answers. Returns the status of every write so far.
    """
    t = Tables(spark, tables_dir)
    rows_schema = Reconciliation(t).rows.schema
    outcomes_schema = rec_ops.write_outcomes(t.write_responses).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_runs(spark, out_dir):
            return
        messages = batch.filter("message is not null").select("message.*")
        feeds = messages.filter(F.col("route").isin(ROUTE_FEED_CHANGED, ROUTE_FEED_FULL))
        new = Reconciliation(t, messages=feeds)
        new.rows = write_run(new.rows, f"{out_dir}/rows", batch_id)
        documents = PricePublication(t, messages=messages.filter(F.col("route") == ROUTE_PRICE_REQUEST)).documents
        adjustments = new.rows.filter("batch_no is not null").select(
            F.lit("stock_adjustment").alias("kind"), "message_id", F.col("batch_no").cast("string").alias("key")
        )
        writes = adjustments.distinct().unionByName(documents.select(F.lit("price_document").alias("kind"), "message_id", "key"))
        write_run(writes, f"{out_dir}/writes", batch_id)
        told = rec_ops.write_outcomes(batch.filter("answer is not null").select("answer.*"))
        told = write_run(told, f"{out_dir}/outcomes", batch_id)

        # Only the stored rows and outcomes of messages that this batch is about are read.
        answered = told.filter("kind = 'stock_adjustment'").select("message_id").distinct()
        about = answered.unionByName(feeds.select("message_id")).distinct()
        runs = processed_messages(spark, out_dir).join(about, "message_id", "left_semi")
        known = committed_rows(spark, out_dir, "rows", rows_schema).join(runs, ["message_id", "run_id"], "left_semi").drop("run_id")
        outcomes = committed_rows(spark, out_dir, "outcomes", outcomes_schema).drop("run_id").unionByName(told)
        seen = known.select("message_id", "route").unionByName(feeds.select("message_id", "route")).distinct()
        logged = Reconciliation(t, messages=materialize(seen, f"{out_dir}/_stages/run_id={batch_id}/logged"))
        logged.rows = known.unionByName(new.rows)
        logged.outcomes = rec_ops.merged_outcomes(outcomes.join(about, "message_id", "left_semi"))
        write_run(logged.logs, f"{out_dir}/logs", batch_id)
        commit_run(spark, out_dir, batch_id, logged.messages)

    sources = {"message": "edi_messages", "answer": "write_responses"}
    streams = {name: table_stream(spark, tables_dir, table, max_files) for name, table in sources.items()}
    wrapped = [stream.select(F.struct("*").alias(name)) for name, stream in streams.items()]
    run_available(wrapped[0].unionByName(wrapped[1], allowMissingColumns=True), handle, f"{out_dir}/_checkpoint", "outcomes", processing_time)
    writes = committed_rows(spark, out_dir, "writes", StructType.fromDDL(WRITE)).drop("run_id")
    return rec_ops.write_statuses(writes, committed_rows(spark, out_dir, "outcomes", outcomes_schema).drop("run_id"))


# Named queries -------------------------------------------------------------------------


def stream_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = stream_orders_job(spark, tables_dir, new_work_dir(spark, "stream_orders"))
    schema = stored_order_schema(Tables(spark, tables_dir))
    return read_latest(spark, path, schema).select(
        "message_id", "client_order_ref", "partner_id", "promised_at", "carrier_ref", "shipping_price"
    )


def stream_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = stream_payments_job(spark, tables_dir, new_work_dir(spark, "stream_payments"))
    t = Tables(spark, tables_dir)
    schema = pay_ops.import_payments(msg.parse_payment_lines(t.edi_messages), t.partners, t.currencies).schema
    return read_latest(spark, path, schema).select("message_id", "payment_reference", "partner_id", "currency_id", "amount")


def stream_publish_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = stream_prices_job(spark, tables_dir, new_work_dir(spark, "stream_prices"))
    return read_outbox(spark, out_dir).select("message_id", "owner", "key", "value", "send_order")


def stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = stream_reconcile_job(spark, tables_dir, new_work_dir(spark, "stream_reconcile"))
    schema = Reconciliation(Tables(spark, tables_dir)).rows.schema
    return read_latest(spark, path, schema).select(
        "message_id", "route", "line_no", "sku", "feed_qty", "target_qty", "current_stock", "delta",
        "status", "error", "batch_no",
    )


def stream_stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the queue as a stream and return the feed rows that it sent."""
    path = stream_stock_feed_job(spark, tables_dir, new_work_dir(spark, "stream_stock_feed"))
    return spark.read.parquet(path).select("feed", *FEED_COLUMNS)


def stream_write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow all writes to the channel and return what became of each."""
    return stream_outcomes_job(spark, tables_dir, new_work_dir(spark, "write_outcomes"))
