"""Readers of integration message bodies: order, payment and stock feed CSV.

A message is one row whose body holds a whole CSV file. Records are cut out with a
regular expression and ``posexplode``-d, so every record keeps its 0-based position in
its message; fields are then split by a second expression and unquoted. Everything stays
a JVM column expression, evaluated per message in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.config import ROUTE_FEED_CHANGED, ROUTE_FEED_FULL, ROUTE_ORDERS, ROUTE_PAYMENTS
from channelsync.functions.dates import parse_plain_timestamp
from channelsync.functions.text import (
    decimal_or_null,
    quotes_balanced,
    split_fields,
    split_records,
    truncated_quantity,
)

# Field layout of an order_import record (headerless, one record per order line).
ORDER_FIELDS = [
    "client_order_ref", "account", "product_id", "customer_product_id", "description",
    "product_uom_qty", "price", "customer_ref", "contact", "company", "street", "street2",
    "city", "state", "postcode", "country", "phone", "mobile", "commitment_date",
    "shipping_code", "shipping_title", "shipping_price", "email", "delivery_instructions",
]

# Field layout of a payment_import record (headerless, one record per order line).
PAYMENT_FIELDS = [
    "id", "order_number", "account", "customer_email", "billing_name", "billing_address",
    "billing_city", "billing_country", "billing_zip", "line_item_name", "sku", "quantity",
    "price", "total_price", "subtotal_price", "shipping_price", "tax", "currency",
    "created_at", "confirmed", "payment_status",
]

EXPECTED_FIELDS = {ROUTE_ORDERS: len(ORDER_FIELDS), ROUTE_PAYMENTS: len(PAYMENT_FIELDS)}


def message_records(messages: DataFrame, routes: list[str]) -> DataFrame:
    """One row per CSV record of the messages on ``routes``, with its position and fields."""
    exploded = messages.filter(F.col("route").isin(routes)).select(
        "message_id",
        "route",
        "received_at",
        "external_id",
        F.posexplode(split_records(F.col("body"))).alias("line_no", "record"),
    )
    balanced = quotes_balanced(F.col("record"))
    return exploded.select(
        "message_id",
        "route",
        "received_at",
        "external_id",
        F.col("line_no").cast("int"),
        "record",
        balanced.alias("balanced"),
        F.when(balanced, split_fields(F.col("record"))).alias("fields"),
    )


def _layout_fields(records: DataFrame, names: list[str]) -> DataFrame:
    good = records.filter(F.col("balanced") & (F.size("fields") == len(names)))
    return good.select(
        "message_id", "line_no", "received_at", "external_id",
        *[F.col("fields")[i].alias(n) for i, n in enumerate(names)],
    )


def parse_order_lines(messages: DataFrame) -> DataFrame:
    """Typed order lines of well-formed order_import records."""
    raw = _layout_fields(message_records(messages, [ROUTE_ORDERS]), ORDER_FIELDS)
    return raw.select(
        "message_id",
        "line_no",
        "received_at",
        "client_order_ref",
        "account",
        F.col("product_id").alias("sku"),
        F.col("product_uom_qty").alias("qty_text"),
        decimal_or_null(F.col("product_uom_qty"), 18, 3).alias("qty"),
        decimal_or_null(F.col("price"), 18, 2).alias("price"),
        "contact", "company", "street", "street2", "city", "state", "postcode", "country",
        "phone", "mobile", "commitment_date", "shipping_title",
        decimal_or_null(F.col("shipping_price"), 18, 2).alias("shipping_price"),
        "email", "delivery_instructions",
    )


def parse_payment_lines(messages: DataFrame) -> DataFrame:
    """Typed payment lines of well-formed payment_import records."""
    raw = _layout_fields(message_records(messages, [ROUTE_PAYMENTS]), PAYMENT_FIELDS)
    return raw.select(
        "message_id",
        "line_no",
        F.col("id").alias("payment_line_id"),
        "order_number",
        "account",
        "customer_email",
        "billing_name",
        "sku",
        decimal_or_null(F.col("quantity"), 18, 3).alias("quantity"),
        decimal_or_null(F.col("price"), 18, 2).alias("price"),
        decimal_or_null(F.col("total_price"), 18, 2).alias("total_price"),
        "currency",
        "created_at",
        "confirmed",
        "payment_status",
    )


def csv_quarantine(messages: DataFrame) -> DataFrame:
    """Order and payment records that cannot be read, with the reason."""
    records = message_records(messages, list(EXPECTED_FIELDS))
    expected = F.when(F.col("route") == ROUTE_ORDERS, len(ORDER_FIELDS)).otherwise(len(PAYMENT_FIELDS))
    count = F.size("fields")
    reason = F.when(~F.col("balanced"), "unbalanced_quote").when(count != expected, "field_count")
    return (
        records.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "message_id",
            "route",
            "line_no",
            "reason",
            F.when(F.col("balanced"), count).cast("int").alias("fields"),
            F.regexp_replace("record", r"[\r\n]+\z", "").alias("raw"),
        )
    )


def parse_stock_feed(messages: DataFrame) -> DataFrame:
    """Typed rows of stock feed messages; fields are found by header name.

    A record whose quote never closes holds the rest of its file, so it has no readable
    fields: its texts are empty, its quantity is null and it isn't valid.
    """
    feeds = messages.filter(F.col("route").isin(ROUTE_FEED_CHANGED, ROUTE_FEED_FULL)).select(
        "message_id", "route", "received_at", split_records(F.col("body")).alias("records")
    )
    headed = feeds.withColumn("header", split_fields(F.get("records", 0)))
    records = headed.select(
        "message_id", "route", "received_at", "header", F.posexplode("records").alias("line_no", "record")
    ).filter(F.col("line_no") > 0)
    balanced = quotes_balanced(F.col("record"))
    data = records.withColumn("balanced", balanced).withColumn("fields", F.when(balanced, split_fields(F.col("record"))))

    def field(name: str):
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.coalesce(F.get("fields", F.when(idx > 0, idx - 1)), F.lit(""))

    qty_text = field("potential_qty")
    qty = F.when(F.col("balanced"), truncated_quantity(qty_text))
    return data.select(
        "message_id",
        "route",
        (F.col("line_no") - 1).cast("int").alias("line_no"),
        "received_at",
        F.trim(field("product_id")).try_cast("bigint").alias("product_id"),
        qty_text.alias("qty_text"),
        qty.alias("qty"),
        qty.isNotNull().alias("valid"),
        field("default_code").alias("default_code"),
        field("region").alias("region"),
        parse_plain_timestamp(field("date_added")).alias("date_added"),
        field("colour").alias("colour"),
    )
