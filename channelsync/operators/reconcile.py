"""Reconcile stock feed messages with the channel's stock.

Two policies exist. The changed-only policy keeps SKUs sellable on one account's price
list, leaves equal stock alone and zeroes products that never run out; the full policy
diffs every SKU in the feed. Both compare with the channel's latest stored answer per
SKU, cut pending adjustments into batches, and log every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelsync.config import ROUTE_FEED_CHANGED, ROUTE_FEED_FULL, ReconcileConfig
from channelsync.functions.text import csv_header, csv_line
from channelsync.operators.orders import partners_by_ref
from channelsync.operators.pricing import pricelist_sku_set

PENDING = "Pending Update"
NO_CHANGE = "No Change"
FAILED = "FAILED"


def last_rows(feed: DataFrame) -> DataFrame:
    """Only the last row per (message, region, SKU) counts; earlier ones are dropped."""
    latest = Window.partitionBy("message_id", "region", "default_code").orderBy(F.desc("line_no"))
    return feed.withColumn("__n", F.row_number().over(latest)).filter("__n = 1").drop("__n")


def account_skus(price_lines: DataFrame, products: DataFrame, partners: DataFrame, account_ref: str) -> DataFrame:
    """Sellable SKUs of the account's price list."""
    account = partners_by_ref(partners).filter(F.col("account") == account_ref).select("partner_id")
    plist = partners.join(account, "partner_id", "left_semi").select("pricelist_id")
    return pricelist_sku_set(price_lines, products).join(plist, "pricelist_id", "left_semi").select(
        F.col("sku").alias("default_code")
    ).distinct()


def _match(rows: DataFrame, matches: DataFrame) -> DataFrame:
    return rows.join(
        matches.select(
            F.col("sku").alias("default_code"),
            F.col("status").alias("__match"),
            "variant_id",
            "inventory_item_id",
            "inventory_item_gid",
            "item_gid_b64",
            "available",
            F.col("product_id").alias("channel_product_id"),
            "product_title",
            "channel_sku",
        ),
        "default_code",
        "left",
    )


def _with_batches(rows: DataFrame, batch_size: int) -> DataFrame:
    """Number pending rows by line_no within their message and cut them into batches.

    A message's rows come from one body, so each window partition is bounded by the
    size of a single message.
    """
    pending = F.col("status") == PENDING
    rank = F.row_number().over(Window.partitionBy("message_id", pending).orderBy("line_no"))
    return rows.withColumn("batch_no", F.when(pending, F.floor((rank - 1) / batch_size).cast("int")))


def _unless_failed(col_name: str):
    """The column on rows that did not fail; failed rows leave channel fields empty."""
    return F.when(F.col("status") != FAILED, F.col(col_name)).alias(col_name)


def reconcile(
    feed: DataFrame, matches: DataFrame, sellable: DataFrame, cfg: ReconcileConfig = ReconcileConfig()
) -> DataFrame:
    """The rows of all feed messages, each under its route's policy.

    Changed-only: adjustments for the SKUs in ``sellable`` whose stock differs. Full: the
    delta of every SKU in the feed, zero deltas included.
    """
    changed = F.col("route") == ROUTE_FEED_CHANGED
    listed = sellable.select("default_code", F.lit(True).alias("__listed"))
    rows = last_rows(feed.join(listed, "default_code", "left").filter(~changed | F.col("__listed")))
    match_status = F.coalesce(F.col("__match"), F.lit("not_asked"))
    error = F.when(~F.col("valid"), "bad_quantity").when(match_status != "matched", match_status)
    status = (
        F.when(F.col("error").isNotNull(), FAILED)
        .when(changed & (F.col("qty") == F.col("available")), NO_CHANGE)
        .otherwise(PENDING)
    )
    pending = F.col("status") == PENDING
    endless = changed & pending & (F.coalesce("colour", F.lit("")) == cfg.unlimited_colour)
    staged = (
        _match(rows, matches)
        .withColumn("error", error)
        .withColumn("status", status)
        .withColumn("__target", F.when(endless, F.lit(0).cast("bigint")).otherwise(F.col("qty")))
        .withColumn("delta", F.when(pending, F.col("__target") - F.col("available")))
    )
    return _with_batches(staged, cfg.batch_size).select(
        "message_id",
        "route",
        "line_no",
        F.col("default_code").alias("sku"),
        F.col("qty").alias("feed_qty"),
        F.when(changed, F.col("__target")).alias("target_qty"),
        _unless_failed("available").alias("current_stock"),
        "delta",
        _unless_failed("variant_id"),
        _unless_failed("inventory_item_id"),
        "status",
        "error",
        "batch_no",
        _unless_failed("inventory_item_gid"),
        _unless_failed("item_gid_b64"),
        _unless_failed("channel_product_id"),
        _unless_failed("product_title"),
        _unless_failed("channel_sku"),
        "received_at",
    )


def adjustment_batches(rows: DataFrame, location: str) -> DataFrame:
    """One adjustment request per (message, batch): the channel's payload in line order."""
    entry = F.struct("line_no", "item_gid_b64", "inventory_item_gid", "delta")
    grouped = (
        rows.filter(F.col("status") == PENDING)
        .groupBy("message_id", "route", "batch_no")
        .agg(F.count(F.lit(1)).cast("int").alias("entries"), F.sort_array(F.collect_list(entry)).alias("__entries"))
    )

    def payload(item):
        return F.to_json(F.transform("__entries", item), {"ignoreNullFields": "false"})

    changed = payload(lambda e: F.struct(e["item_gid_b64"].alias("inventoryItemId"), e["delta"].alias("availableDelta")))
    full = payload(
        lambda e: F.struct(
            e["inventory_item_gid"].alias("inventoryItemId"), e["delta"].alias("delta"), F.lit(location).alias("locationId")
        )
    )
    return grouped.select(
        "message_id", "route", "batch_no", "entries",
        F.when(F.col("route") == ROUTE_FEED_CHANGED, changed).otherwise(full).alias("payload"),
    )


def _classified(responses: DataFrame) -> DataFrame:
    """``responses`` with ``outcome``, ``message`` and ``accepted``: whether the answer shows that the write was
    carried out, which takes a whole JSON object with data and without any errors."""
    schema = (
        "errors array<struct<message: string>>, data map<string, struct<"
        "userErrors: array<struct<field: array<string>, message: string>>>>"
    )
    doc = F.from_json("body", schema)
    valid = F.try_parse_json("body").isNotNull()
    first_error = F.get(doc["errors"], 0)["message"]
    payload = F.get(F.map_values(doc["data"]), 0)
    user_error = F.get(payload["userErrors"], 0)["message"]
    has_errors = F.coalesce(F.size(doc["errors"]) > 0, F.lit(False))
    has_user_errors = F.coalesce(F.size(payload["userErrors"]) > 0, F.lit(False))
    adjustment = F.col("kind") == "stock_adjustment"
    outcome = (
        F.when(adjustment & (F.col("status_code") != 200), "http_error")
        .when(adjustment & (~valid | doc["data"].isNull() & ~has_errors), "no_data")
        .when(~valid, "invalid_json")
        .when(has_errors, "errors")
        .when(has_user_errors, "user_errors")
        .otherwise("ok")
    )
    message = (
        F.when(F.col("outcome") == "http_error", F.concat(F.lit("HTTP "), F.col("status_code").cast("string")))
        .when(F.col("outcome") == "no_data", "No data")
        .when(F.col("outcome") == "invalid_json", "Invalid JSON")
        .when(F.col("outcome") == "errors", F.coalesce(first_error, F.lit("error")))
        .when(F.col("outcome") == "user_errors", F.coalesce(user_error, F.lit("user error")))
        .otherwise("Success")
    )
    whole = valid & ~F.array_contains(F.json_object_keys("body"), "errors") & F.get_json_object("body", "$.data").startswith("{")
    accepted = F.coalesce(whole & ~has_user_errors & (~adjustment | (F.col("status_code") == 200)), F.lit(False))
    return responses.withColumn("outcome", outcome).withColumns({"message": message, "accepted": accepted})


def classify_write_responses(responses: DataFrame) -> DataFrame:
    """Label stored write answers as success or with the channel's error text.

    ``responses`` has (response_id, kind, message_id, key, status_code, body); ``kind`` is
    'stock_adjustment' or 'price_document'. Every stored answer gets a row. ``outcome`` is 'ok',
    'http_error', 'no_data', 'invalid_json', 'errors' (the request failed) or 'user_errors' (its
    content was refused).
    """
    return _classified(responses).select(
        "response_id", "kind", "message_id", "key", "status_code", (F.col("outcome") == "ok").alias("ok"), "message", "outcome"
    )


def write_outcomes(responses: DataFrame) -> DataFrame:
    """What became of each write, from the stored answers.

    One row per (kind, message_id, key) with the number of ``answers``, the first answer that
    accepted the write as ``settled`` (response_id, answered_at; null if none did) and the ``last`` one
    (response_id, message). Rows of several such tables can be put together by ``merged_outcomes``.
    """
    accepted = F.when(F.col("accepted"), F.struct("response_id", "answered_at"))
    return _classified(responses).groupBy("kind", "message_id", "key").agg(
        F.count(F.lit(1)).alias("answers"), F.min(accepted).alias("settled"),
        F.max(F.struct("response_id", "message")).alias("last"),
    )


def merged_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per write from those that were worked out for parts of the answers."""
    return outcomes.groupBy("kind", "message_id", "key").agg(
        F.sum("answers").alias("answers"), F.min("settled").alias("settled"), F.max("last").alias("last")
    )


def write_statuses(writes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each of ``writes`` (kind, message_id, key) as 'Success', 'Fail' or 'Queued', with its number of answers.

    ``settled_at`` is when the channel first accepted it.
    """
    status = F.when(F.col("answers").isNull(), "Queued").when(F.col("settled").isNull(), "Fail").otherwise("Success")
    return writes.join(merged_outcomes(outcomes), ["kind", "message_id", "key"], "left").select(
        "kind", "message_id", "key", status.alias("status"), F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.col("settled.answered_at").alias("settled_at"),
    )


def batch_outcomes(outcomes: DataFrame) -> DataFrame:
    """(message_id, batch_no, ok, message) of the stock adjustments among ``write_outcomes``."""
    ok = F.col("settled").isNotNull()
    return outcomes.filter(F.col("kind") == "stock_adjustment").select(
        "message_id", F.col("key").try_cast("int").alias("batch_no"), ok.alias("ok"),
        F.when(ok, "Success").otherwise(F.col("last.message")).alias("message"),
    )


# Header of the 15-column audit log of the changed-only policy, as its readers expect it.
DETAILED_COLUMNS = [
    "Time", "Title", "Shopify Template ID", "Shopify Variant ID", "Shopify Inventory Item ID",
    "Shopify Current Stock", "Shopify Sku", "Odoo Sku", "Odoo Stock", "Success?", "Error Message",
    "GraphQL Query", "GraphQL Response", "Inventory Request URL", "Inventory Response",
]

# Header of the 9-column audit log of the full policy, as its readers expect it.
COMPACT_COLUMNS = [
    "Time", "Shopify Variant ID", "Shopify Inventory Item ID", "Current Shopify Stock", "Odoo Stock",
    "Delta", "SKU", "Status", "Response",
]


def _batch_outcomes(rows: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    batches = rows.filter(F.col("batch_no").isNotNull()).select("message_id", "batch_no").distinct()
    if outcomes is None:
        return batches.select("message_id", "batch_no", F.lit("Queued").alias("outcome"), F.lit("").alias("detail"))
    return batches.join(outcomes, ["message_id", "batch_no"], "left").select(
        "message_id",
        "batch_no",
        F.when(F.col("ok"), "Success").when(~F.col("ok"), "Fail").otherwise("Queued").alias("outcome"),
        F.coalesce(F.col("message"), F.lit("")).alias("detail"),
    )


def _log_document(messages: DataFrame, items: DataFrame, batch_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Gather item lines (by line_no) then batch lines (by batch_no) into one CSV per message.

    One message's log is bounded by the message's own rows. A message without any has the
    header alone.
    """
    header = F.lit(csv_header(columns) + "\r\n")
    lines = items.select("message_id", F.lit(0).alias("__part"), F.col("line_no").alias("__seq"), "__line").unionByName(
        batch_rows.select("message_id", F.lit(1).alias("__part"), F.col("batch_no").alias("__seq"), "__line")
    )
    logs = lines.groupBy("message_id").agg(
        F.concat(
            header,
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("__part", "__seq", "__line"))), lambda e: e["__line"]),
                "\r\n",
            ),
            F.lit("\r\n"),
        ).alias("body")
    )
    return messages.join(logs, "message_id", "left").select("message_id", F.coalesce("body", header).alias("body"), "route")


def _on_route(messages: DataFrame, route: str) -> DataFrame:
    return messages.filter(F.col("route") == route).select("message_id", "route").distinct()


def audit_log_detailed(
    messages: DataFrame,
    rows: DataFrame,
    clock: dt.datetime,
    outcomes: DataFrame | None = None,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """The 15-column log of each changed-only message: item rows, then one row per batch.

    ``outcomes`` (see ``batch_outcomes``) tell what became of the batches, which otherwise are
    'Queued'. ``lookups`` (sku, query, response) fill the columns about the channel's answer for the SKU.
    """
    messages, rows = _on_route(messages, ROUTE_FEED_CHANGED), rows.filter(F.col("route") == ROUTE_FEED_CHANGED)
    if lookups is None:
        rows = rows.withColumns({"query": F.lit(""), "response": F.lit("")})
    else:
        rows = rows.join(lookups, "sku", "left")
    time = F.lit(clock.strftime("%Y-%m-%d %H:%M:%S"))
    items = rows.select(
        "message_id",
        "line_no",
        csv_line(
            time, F.col("product_title"), F.col("channel_product_id"), F.col("variant_id"), F.col("inventory_item_id"),
            F.col("current_stock"), F.col("channel_sku"), F.col("sku"), F.col("target_qty"), F.col("status"),
            F.col("error"), F.col("query"), F.col("response"), F.lit(""), F.lit(""),
        ).alias("__line"),
    )
    batch = _batch_outcomes(rows, outcomes)
    filler = F.lit("BATCH")
    batch_rows = batch.select(
        "message_id",
        "batch_no",
        csv_line(
            time, filler, filler, filler, filler, filler, filler, filler, filler,
            F.col("outcome"), F.col("detail"), filler, filler, filler, filler,
        ).alias("__line"),
    )
    return _log_document(messages, items, batch_rows, DETAILED_COLUMNS)


def audit_log_compact(
    messages: DataFrame, rows: DataFrame, clock: dt.datetime, outcomes: DataFrame | None = None
) -> DataFrame:
    """The 9-column log of each full message: item rows, then one row per batch."""
    messages, rows = _on_route(messages, ROUTE_FEED_FULL), rows.filter(F.col("route") == ROUTE_FEED_FULL)
    time = F.lit(clock.strftime("%Y-%m-%d %H:%M:%S"))

    def na(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("#N/A"))

    items = rows.select(
        "message_id",
        "line_no",
        csv_line(
            time, na("variant_id"), na("inventory_item_id"), na("current_stock"), F.col("feed_qty"), na("delta"),
            F.col("sku"), F.col("status"), F.coalesce(F.col("error"), F.lit("")),
        ).alias("__line"),
    )
    batch = _batch_outcomes(rows, outcomes)
    filler = F.lit("BATCH")
    batch_rows = batch.select(
        "message_id",
        "batch_no",
        csv_line(time, filler, filler, filler, filler, filler, filler, F.col("outcome"), F.col("detail")).alias("__line"),
    )
    return _log_document(messages, items, batch_rows, COMPACT_COLUMNS)


def stock_drift_summary(rows: DataFrame) -> DataFrame:
    """Per feed message: how many rows failed, matched or need adjusting, and by how much."""
    pending = F.col("status") == PENDING
    return rows.groupBy("message_id", "route").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == NO_CHANGE).alias("unchanged"),
        F.count_if(pending).alias("pending"),
        F.count_if(pending & (F.col("delta") == 0)).alias("zero_deltas"),
        F.coalesce(F.sum(F.when(pending, F.abs("delta"))), F.lit(0)).cast("bigint").alias("abs_delta"),
        F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("net_delta"),
        F.count_distinct("batch_no").alias("batches"),
    )
