"""Named queries about what accounts were charged and paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelsync.operators import accounts as ops
from channelsync.operators.payments import import_payments
from channelsync.plans.orders import OrderImport
from channelsync.plans.pricing import PricePublication
from channelsync.session import new_work_dir
from channelsync.sources.messages import parse_payment_lines
from channelsync.sources.tables import Tables


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed orders and payments of every account in time order, with the running balance."""
    t = Tables(spark, tables_dir)
    imp = OrderImport(t).materialize(new_work_dir(spark, "statements"), "line_products", "headers")
    orders = ops.order_entries(imp.verdicts, imp.headers, imp.line_products, t.partners, t.pricelists)
    payments = import_payments(parse_payment_lines(t.edi_messages), t.partners, t.currencies)
    return ops.account_statements(orders.unionByName(ops.payment_entries(payments, t.edi_messages)))


def order_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices charged on confirmed order lines against the accounts' own price lists."""
    t = Tables(spark, tables_dir)
    imp = OrderImport(t).materialize(new_work_dir(spark, "price_check"), "line_products", "headers")
    return ops.order_price_check(imp.verdicts, imp.headers, imp.line_products, t.partners, PricePublication(t).matrix)
