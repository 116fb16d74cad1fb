"""Payment import: flat payment messages -> one inbound payment per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.config import PaymentConfig
from channelsync.operators.orders import partners_by_ref

PAYMENT_KEY = ["message_id", "order_number"]


def payment_orders(lines: DataFrame) -> DataFrame:
    """One header per (message_id, order_number), taken from its lowest line."""
    return (
        lines.groupBy(*PAYMENT_KEY)
        .agg(F.min_by(F.struct("account", "total_price", "currency"), "line_no").alias("__h"))
        .select(*PAYMENT_KEY, "__h.account", "__h.total_price", "__h.currency")
    )


def currencies_by_code(currencies: DataFrame) -> DataFrame:
    return currencies.groupBy(F.col("name").alias("currency")).agg(F.min("currency_id").alias("currency_id"))


def import_payments(
    lines: DataFrame, partners: DataFrame, currencies: DataFrame, cfg: PaymentConfig = PaymentConfig()
) -> DataFrame:
    """A payment per order whose account is known; the amount is the header's total_price."""
    orders = payment_orders(lines).join(partners_by_ref(partners), "account", "inner")
    return orders.join(currencies_by_code(currencies), "currency", "left").select(
        "message_id",
        F.col("order_number").alias("payment_reference"),
        "partner_id",
        "currency_id",
        F.lit(cfg.payment_type).alias("payment_type"),
        F.col("total_price").alias("amount"),
        F.lit(cfg.is_internal_transfer).alias("is_internal_transfer"),
        F.lit(cfg.destination_account_id).cast("bigint").alias("destination_account_id"),
        F.lit(cfg.allocation_state).alias("allocation_state"),
        F.col("order_number").alias("ref"),
    )


def skipped_payments(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Payment orders whose header account matches no partner ref."""
    return (
        payment_orders(lines)
        .join(partners_by_ref(partners), "account", "left_anti")
        .select(*PAYMENT_KEY, "account", F.lit("unknown_partner").alias("reason"))
    )


def order_payment_match(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of each imported order, matched on reference and partner.

    Payments are reduced per (reference, partner) before the join, so an order paid many
    times still meets a single row.
    """
    paid = payments.groupBy(F.col("payment_reference").alias("client_order_ref"), "partner_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("paid_amount"),
    )
    value = F.aggregate(
        F.col("lines"),
        F.lit(None).cast("decimal(38,5)"),
        lambda acc, l: F.when(
            (l["qty"] * l["price_unit"]).isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0).cast("decimal(38,5)")) + (l["qty"] * l["price_unit"]).cast("decimal(38,5)")),
    )
    joined = orders.join(paid, ["client_order_ref", "partner_id"], "left")
    count = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    return joined.select(
        "message_id",
        "client_order_ref",
        "partner_id",
        count.alias("payments"),
        "paid_amount",
        value.cast("decimal(38,5)").alias("lines_value"),
        F.when(count == 0, "unpaid").when(count == 1, "paid").otherwise("paid_repeatedly").alias("status"),
    )
