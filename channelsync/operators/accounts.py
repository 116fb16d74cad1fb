"""What accounts were charged and paid: statements, and checks against their own prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.functions.ordered import running_totals
from channelsync.operators.orders import ORDER_KEY

MONEY = "decimal(38,5)"


def order_entries(verdicts: DataFrame, headers: DataFrame, line_products: DataFrame, partners: DataFrame, pricelists: DataFrame) -> DataFrame:
    """What each confirmed order charges its account, in the currency of the account's price list."""
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY, "partner_id")
    goods = line_products.groupBy(*ORDER_KEY).agg(F.sum(F.col("qty") * F.col("price")).alias("__goods"))
    currency = partners.select("partner_id", "pricelist_id").join(pricelists.select("pricelist_id", "currency_id"), "pricelist_id")
    nothing = F.lit(0).cast(MONEY)
    return (
        confirmed.join(headers.select(*ORDER_KEY, "received_at", "shipping_price"), ORDER_KEY)
        .join(goods, ORDER_KEY, "left")
        .join(currency, "partner_id", "left")
        .select(
            "message_id", F.col("client_order_ref").alias("reference"), "partner_id", F.lit("order").alias("entry"),
            F.col("received_at").alias("booked_at"), "currency_id",
            (F.coalesce("__goods", nothing) + F.coalesce("shipping_price", nothing)).cast(MONEY).alias("amount"),
        )
    )


def payment_entries(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Each payment as a negative amount, booked when its message was received."""
    received = messages.groupBy("message_id").agg(F.min("received_at").alias("booked_at"))
    return payments.join(received, "message_id").select(
        "message_id", F.col("payment_reference").alias("reference"), "partner_id", F.lit("payment").alias("entry"),
        "booked_at", "currency_id", (-F.coalesce("amount", F.lit(0))).cast(MONEY).alias("amount"),
    )


def account_statements(entries: DataFrame) -> DataFrame:
    """The entries with the running balance of their account and currency.

    Entries without a currency have a balance of their own. Balances are summed over range
    partitions, so many tasks share an account that most entries belong to.
    """
    keyed = entries.withColumn("__currency", F.coalesce(F.col("currency_id").cast("string"), F.lit("")))
    summed = running_totals(keyed, ["partner_id", "__currency"], ["booked_at", "message_id", "reference"], {"balance": "amount"})
    return summed.withColumn("balance", F.col("balance").cast(MONEY)).drop("__currency")


def order_price_check(verdicts: DataFrame, headers: DataFrame, lines: DataFrame, partners: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each line of the confirmed orders with the account's own price for its SKU and delivery method.

    ``list_price`` is null where the account's list has no such price. Lines and prices meet on
    list, SKU and method together, as most orders share one account and so one list.
    """
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY, "partner_id")
    orders = confirmed.join(headers.select(*ORDER_KEY, "carrier_ref"), ORDER_KEY).join(
        partners.select("partner_id", "pricelist_id"), "partner_id", "left"
    )
    prices = matrix.select("pricelist_id", "sku", "carrier_ref", F.col("price").alias("list_price"))
    return (
        lines.select(*ORDER_KEY, "line_no", "sku", F.col("price").alias("charged"))
        .join(orders, ORDER_KEY)
        .join(prices, ["pricelist_id", "sku", "carrier_ref"], "left")
        .select(
            "message_id", F.col("line_no").cast("int").alias("line_no"), "client_order_ref", "partner_id", "pricelist_id",
            "sku", "carrier_ref", "charged", "list_price",
            (F.col("charged") - F.col("list_price")).cast("decimal(19,2)").alias("difference"),
        )
    )
