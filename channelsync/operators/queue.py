"""Change-queue and message-traffic statistics for operating the sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelsync.functions.dates import hours_between, whole_hours_between
from channelsync.functions.ordered import max_before
from channelsync.operators.stock import changes_by_region, region_stock


def queue_backlog(changes: DataFrame, regions: DataFrame, clock: dt.datetime) -> DataFrame:
    """Per region (null for unmapped warehouses): size and age of what waits in the queue."""
    tagged = changes.join(regions, "warehouse_id", "left")
    per_region = tagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("markers"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(F.struct("product_id", "date_added")).alias("pending_changes"),
        F.min("date_added").alias("oldest"),
        F.count_if(F.col("date_added").isNull()).alias("undated"),
    )
    return per_region.select(
        "region",
        "markers",
        "products",
        "pending_changes",
        "oldest",
        whole_hours_between(F.col("oldest"), F.lit(clock).cast("timestamp_ntz")).alias("max_wait_hours"),
        "undated",
    )


def stuck_queue_markers(
    changes: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    feed_regions: DataFrame,
) -> DataFrame:
    """Markers no feed run can ever acknowledge, with the first reason that applies."""
    enabled = feed_regions.select("region").distinct().withColumn("__enabled", F.lit(True))
    stocked = region_stock(stock, regions).select("product_id", "region", F.lit(True).alias("__stocked"))
    known = products.select("product_id", F.col("channel_published").alias("__published"))
    tagged = (
        changes.join(regions, "warehouse_id", "left")
        .join(F.broadcast(enabled), "region", "left")
        .join(known, "product_id", "left")
        .join(stocked, ["product_id", "region"], "left")
    )
    reason = (
        F.when(F.col("region").isNull(), "unmapped_warehouse")
        .when(F.col("__enabled").isNull(), "feed_disabled")
        .when(F.col("__published").isNull(), "unknown_product")
        .when(~F.col("__published"), "unpublished")
        .when(F.col("__stocked").isNull(), "no_stock")
    )
    return tagged.select("change_id", "product_id", "warehouse_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def hot_products_by_changes(changes: DataFrame, regions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products with the most markers per region (ties to the lower id).

    Counts are pre-aggregated map-side; the ranking window gets a WindowGroupLimit, so
    only ``top`` rows per region and task cross the shuffle.
    """
    counts = changes_by_region(changes, regions).groupBy("region", "product_id").agg(
        F.count(F.lit(1)).alias("markers")
    )
    order = Window.partitionBy("region").orderBy(F.col("markers").desc(), F.col("product_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select(
        "region", F.col("rank").cast("int"), "product_id", "markers"
    )


def approx_daily_changed_products(changes: DataFrame, regions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct products changed per (region, day)."""
    dated = changes_by_region(changes, regions).filter(F.col("date_added").isNotNull())
    return dated.groupBy("region", F.to_date("date_added").alias("day")).agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
        F.count(F.lit(1)).alias("markers"),
    )


def queue_wait_quantiles(
    changes: DataFrame, regions: DataFrame, clock: dt.datetime, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 95th percentile of marker waits (hours) per region."""
    waits = changes_by_region(changes, regions).filter(F.col("date_added").isNotNull()).select(
        "region", hours_between(F.col("date_added"), F.lit(clock).cast("timestamp_ntz")).alias("wait")
    )
    q = waits.groupBy("region").agg(
        F.count(F.lit(1)).alias("markers"),
        F.percentile_approx("wait", [0.5, 0.95], accuracy).alias("__q"),
    )
    return q.select("region", "markers", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def edi_message_inventory(messages: DataFrame) -> DataFrame:
    """Daily messages per route with bytes, replays and late arrivals.

    A replay repeats the non-empty body of an earlier message on its route: bodies are
    grouped by their SHA-256, so only digests are shuffled. A message is late when a
    message with a lower id arrived after it; the running maximum of arrival times over
    message ids is computed over range partitions rather than in one ordered task.
    """
    base = messages.select(
        "message_id",
        "route",
        "received_at",
        F.octet_length("body").alias("bytes"),
        F.when(F.length("body") > 0, F.sha2("body", 256)).alias("__digest"),
    )
    first_seen = (
        base.filter(F.col("__digest").isNotNull())
        .groupBy("route", "__digest")
        .agg(F.min(F.struct("received_at", "message_id")).alias("__first"))
    )
    flagged = base.join(first_seen, ["route", "__digest"], "left").withColumn(
        "__replay",
        F.col("__first").isNotNull() & (F.struct("received_at", "message_id") > F.col("__first")),
    )
    flagged = max_before(flagged, "message_id", "received_at", "__prior_max").withColumn(
        "__late", F.coalesce(F.col("received_at") < F.col("__prior_max"), F.lit(False))
    )
    return flagged.groupBy("route", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_if("__replay").alias("replays"),
        F.count_if("__late").alias("late"),
    )
