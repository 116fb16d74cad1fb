"""Stored channel answers to "variant by SKU at a location" lookups, flattened to columns."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelsync.functions.text import base64_text, gid_number

# Shape of a lookup answer; fields the jobs do not read are left out.
VARIANT_ANSWER_SCHEMA = (
    "array<struct<data: struct<productVariants: struct<edges: array<struct<node: struct<"
    "id: string, title: string, sku: string, "
    "inventoryItem: struct<id: string, inventoryLevel: struct<available: bigint>>, "
    "product: struct<id: string, title: string>>>>>>>>"
)


def variant_edges(body: Column) -> Column:
    """The variants that an answer lists; null when it isn't one JSON value of that shape."""
    # Read as the only item of a list, since text after a JSON value would otherwise be ignored.
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), VARIANT_ANSWER_SCHEMA)
    return F.when(F.size(items) == 1, F.get(items, 0)["data"]["productVariants"]["edges"])


def flatten_variant_responses(responses: DataFrame) -> DataFrame:
    """One row per answer: the first variant's ids, SKU and stock, or the error."""
    parsed = responses.withColumn("__edges", variant_edges(F.col("body")))
    edges = F.col("__edges")
    error = (
        F.when(F.col("status_code") != 200, "http_error")
        .when(edges.isNull(), "invalid_structure")
        .when(F.size(edges) == 0, "no_data")
    )
    node = F.get(edges, 0)["node"]
    flat = parsed.withColumn("error", error)

    def ok(value):
        return F.when(F.col("error").isNull(), value)

    return flat.select(
        "response_id",
        "requested_sku",
        "location_gid",
        "fetched_at",
        "error",
        ok(F.size(edges)).cast("int").alias("edges"),
        ok(gid_number(node["id"])).alias("variant_id"),
        ok(gid_number(node["product"]["id"])).alias("product_id"),
        ok(node["product"]["title"]).alias("product_title"),
        ok(node["sku"]).alias("channel_sku"),
        ok(gid_number(node["inventoryItem"]["id"])).alias("inventory_item_id"),
        ok(node["inventoryItem"]["id"]).alias("inventory_item_gid"),
        ok(base64_text(node["inventoryItem"]["id"])).alias("item_gid_b64"),
        ok(node["inventoryItem"]["inventoryLevel"]["available"]).alias("available"),
    )


def latest_answers(responses: DataFrame, location: str) -> DataFrame:
    """The latest answer per requested SKU at one location (ties to the highest id).

    Only (sku, fetched_at, response_id) are aggregated; the winning bodies are then
    fetched by a semi join, so large bodies never pass through the aggregation.
    """
    here = responses.filter(F.col("location_gid") == location)
    winners = here.groupBy("requested_sku").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    return here.join(winners, ["requested_sku", "response_id"], "left_semi")


def lookup_texts(responses: DataFrame, location: str) -> DataFrame:
    """(sku, query, response): what was asked last about each SKU at ``location``, and the answer as it came."""
    return latest_answers(responses, location).select(
        F.col("requested_sku").alias("sku"), _query().alias("query"), F.col("body").alias("response")
    )


def _query() -> Column:
    return F.concat(F.lit("sku:"), F.col("requested_sku"), F.lit(" location:"), F.col("location_gid"))


def dated_matches(responses: DataFrame, location: str) -> DataFrame:
    """``sku_variant_match`` and ``lookup_texts`` in one table, with the time of each answer."""
    texts = lookup_texts(responses, location)
    times = latest_answers(responses, location).select("response_id", "fetched_at")
    return sku_variant_match(responses, location).join(times, "response_id").join(texts, "sku")


def merged_matches(*tables: DataFrame) -> DataFrame:
    """The latest answer of each SKU among several ``dated_matches``."""
    rows = functools.reduce(DataFrame.unionByName, tables)
    latest = rows.groupBy("sku").agg(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id"))
    return rows.join(latest, ["sku", "response_id"], "left_semi")


def sku_variant_match(responses: DataFrame, location: str) -> DataFrame:
    """The channel's current answer per SKU at ``location`` and whether stock can be compared."""
    flat = flatten_variant_responses(latest_answers(responses, location))
    status = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("available").isNull(), "no_level")
        .otherwise("matched")
    )
    return flat.select(
        F.col("requested_sku").alias("sku"),
        "response_id",
        status.alias("status"),
        "variant_id",
        "inventory_item_id",
        "inventory_item_gid",
        "item_gid_b64",
        "available",
        "product_id",
        "product_title",
        "channel_sku",
    )
