"""Job that puts refused writes into an outbox once more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelsync.operators import resend as ops
from channelsync.operators.reconcile import classify_write_responses
from channelsync.plans.pricing import PricePublication
from channelsync.plans.reconcile import Reconciliation
from channelsync.session import materialize, new_work_dir
from channelsync.sources.tables import Tables


def write_resends(t: Tables, out_dir: str) -> DataFrame:
    """Write the refused stock adjustments and price documents to ``out_dir`` and return them.

    Only the messages behind refused writes are worked out again.
    """
    refused = materialize(ops.refused_writes(classify_write_responses(t.write_responses)), f"{out_dir}/refused")

    def messages(kind: str) -> DataFrame:
        return t.edi_messages.join(refused.filter(refused["kind"] == kind), "message_id", "left_semi")

    batches = Reconciliation(t, messages=messages("stock_adjustment")).batches
    documents = PricePublication(t, messages=messages("price_document")).documents
    return materialize(ops.writes_to_resend(refused, batches, documents), f"{out_dir}/outbox")


def resend_failed_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an outbox of all writes that the channel refused and return it."""
    return write_resends(Tables(spark, tables_dir), new_work_dir(spark, "resend"))
