"""Writes that the sales channel refused, gathered so that they can be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITE_KEY = ["kind", "message_id", "key"]


def refused_writes(answers: DataFrame) -> DataFrame:
    """Writes with answers, none of them a success, from the rows of ``classify_write_responses``.

    ``attempts`` counts the answers; the last one gives ``last_outcome`` and ``last_message``.
    A write that once succeeded is left out, as a stock change sent twice would count twice.
    """
    last = F.max_by(F.struct("outcome", "message"), "response_id")
    return (
        answers.groupBy(*WRITE_KEY)
        .agg(F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("__ok"), last.alias("__last"))
        .filter(~F.col("__ok"))
        .select(*WRITE_KEY, "attempts", F.col("__last.outcome").alias("last_outcome"), F.col("__last.message").alias("last_message"))
    )


def writes_to_resend(refused: DataFrame, batches: DataFrame, documents: DataFrame) -> DataFrame:
    """The refused writes that exist among stock adjustment batches and price documents, with their payloads."""
    writes = batches.select(
        F.lit("stock_adjustment").alias("kind"), "message_id", F.col("batch_no").cast("string").alias("key"), "payload"
    ).unionByName(documents.select(F.lit("price_document").alias("kind"), "message_id", "key", F.col("value").alias("payload")))
    return refused.join(writes, WRITE_KEY).select(*refused.columns, "payload")
