"""Payment import job and its named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.operators import payments as ops
from channelsync.config import ROUTE_PAYMENTS
from channelsync.plans.orders import OrderImport
from channelsync.plans.outputs import commit_run, committed_runs, new_run_id, read_latest, write_run
from channelsync.session import new_work_dir
from channelsync.sources import messages as msg
from channelsync.sources.tables import Tables


def write_payments(
    spark: SparkSession, t: Tables, out_dir: str, messages: DataFrame | None = None, run_id: int | None = None
) -> dict[str, str]:
    """Write payments and skipped orders as run logs keyed by message, so replays replace."""
    run_id = new_run_id() if run_id is None else run_id
    messages = (messages if messages is not None else t.edi_messages).filter(F.col("route") == ROUTE_PAYMENTS)
    lines = msg.parse_payment_lines(messages)
    paths = {"payments": f"{out_dir}/payments", "skipped": f"{out_dir}/skipped"}
    if run_id not in committed_runs(spark, out_dir):
        write_run(ops.import_payments(lines, t.partners, t.currencies), paths["payments"], run_id)
        write_run(ops.skipped_payments(lines, t.partners), paths["skipped"], run_id)
        commit_run(spark, out_dir, run_id, messages)
    return paths


def parse_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.parse_payment_lines(Tables(spark, tables_dir).edi_messages)


def import_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the payment job and return the payments it wrote."""
    t = Tables(spark, tables_dir)
    paths = write_payments(spark, t, new_work_dir(spark, "import_payments"))
    schema = ops.import_payments(msg.parse_payment_lines(t.edi_messages), t.partners, t.currencies).schema
    return read_latest(spark, paths["payments"], schema).select(
        "message_id", "payment_reference", "partner_id", "currency_id", "payment_type", "amount",
        "is_internal_transfer", "destination_account_id", "allocation_state", "ref",
    )


def skipped_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.skipped_payments(msg.parse_payment_lines(t.edi_messages), t.partners)


def order_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    imp = OrderImport(t).materialize(new_work_dir(spark, "order_payments"), "line_products", "headers")
    payments = ops.import_payments(msg.parse_payment_lines(t.edi_messages), t.partners, t.currencies)
    return ops.order_payment_match(imp.orders, payments)
