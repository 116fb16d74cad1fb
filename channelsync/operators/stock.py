"""Stock feed: queued product changes -> regional availability rows -> feed messages.

The change queue holds (product, warehouse, time) markers. A feed run collapses them to
distinct (product, region, time) changes, prices each with the signed sum of the
region's stock, names it by the product's channel SKU, keeps the oldest ``k`` rows per
feed, and acknowledges what it sent by removing the product's markers in that region.

Stock is summed per (product, region) *before* it meets the queue, so a product with a
huge share of the markers never fans out over warehouses; the queue side only carries
distinct (product, region, time) keys, which map-side partial aggregation produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelsync.config import StockFeedConfig
from channelsync.functions.text import csv_header, csv_line

FEED_COLUMNS = ["product_id", "potential_qty", "default_code", "region", "date_added", "colour"]


def warehouse_regions(spark: SparkSession, cfg: StockFeedConfig) -> DataFrame:
    """Configuration rows (warehouse_id, region); tiny and fixed, so always broadcast."""
    return F.broadcast(
        spark.createDataFrame(cfg.warehouse_rows(), "warehouse_id bigint, region string")
    )


def feed_regions(spark: SparkSession, cfg: StockFeedConfig) -> DataFrame:
    """Configuration rows (feed, region) of the enabled feeds."""
    return F.broadcast(spark.createDataFrame(cfg.feed_rows(), "feed string, region string"))


def changes_by_region(changes: DataFrame, regions: DataFrame) -> DataFrame:
    """Markers at mapped warehouses, tagged with their region; the rest drop out."""
    return changes.join(regions, "warehouse_id", "inner")


def pending_region_changes(changes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (product_id, region, date_added) with the markers and warehouses behind it.

    Two plain aggregations (per warehouse, then per change) replace a distinct count,
    so both stay partial, map-side aggregations.
    """
    per_warehouse = (
        changes_by_region(changes, regions)
        .groupBy("product_id", "region", "date_added", "warehouse_id")
        .agg(F.count(F.lit(1)).alias("markers"))
    )
    return per_warehouse.groupBy("product_id", "region", "date_added").agg(
        F.sum("markers").cast("bigint").alias("markers"),
        F.count(F.lit(1)).alias("warehouses"),
    )


def channel_partners(partners: DataFrame, channel_ref: str) -> DataFrame:
    return partners.filter(F.col("ref") == F.lit(channel_ref)).select("partner_id")


def channel_sku_map(
    products: DataFrame, aliases: DataFrame, partners: DataFrame, channel_ref: str = "CHANNEL"
) -> DataFrame:
    """(product_id, channel_sku, from_alias): channel aliases, else the product's own SKU."""
    alias_names = (
        aliases.filter(F.col("name").isNotNull())
        .join(channel_partners(partners, channel_ref), "partner_id", "left_semi")
        .select("product_id", F.col("name").alias("channel_sku"))
        .distinct()
    )
    return (
        products.select("product_id", "default_code")
        .join(alias_names, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("channel_sku", "default_code").alias("channel_sku"),
            F.col("channel_sku").isNotNull().alias("from_alias"),
        )
    )


def region_stock(stock: DataFrame, regions: DataFrame) -> DataFrame:
    """Signed sum of known potential quantity per (product_id, region)."""
    return (
        stock.filter(F.col("potential_qty").isNotNull())
        .join(regions, "warehouse_id", "inner")
        .groupBy("product_id", "region")
        .agg(F.sum("potential_qty").alias("potential_qty"))
    )


def regional_stock(
    changes: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    aliases: DataFrame,
    partners: DataFrame,
    regions: DataFrame,
    channel_ref: str = "CHANNEL",
) -> DataFrame:
    """Feed rows of every pending change in every mapped region, before any cap."""
    published = products.filter(F.col("channel_published")).select("product_id", "colour")
    skus = channel_sku_map(products, aliases, partners, channel_ref).select(
        "product_id", F.col("channel_sku").alias("default_code")
    )
    priced = region_stock(stock, regions).join(published, "product_id").join(skus, "product_id")
    pending = changes_by_region(changes, regions).select("product_id", "region", "date_added").distinct()
    return pending.join(priced, ["product_id", "region"]).select(
        "product_id", "default_code", "region", "date_added", "colour", "potential_qty"
    )


def feed_order() -> list:
    """Oldest first, undated last, then product, region and SKU."""
    return [
        F.col("date_added").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("default_code").asc_nulls_last(),
    ]


def oldest_per_feed(rows: DataFrame, feeds: DataFrame, k: int) -> DataFrame:
    """The k oldest rows of each feed.

    ``row_number() <= k`` lets Spark insert a WindowGroupLimit before the shuffle, so each
    task forwards at most k rows per feed and a feed never lands whole in one task.
    """
    tagged = rows.join(feeds, "region", "inner")
    ranked = tagged.withColumn("__rank", F.row_number().over(Window.partitionBy("feed").orderBy(*feed_order())))
    return ranked.filter(F.col("__rank") <= k).drop("__rank")


def stock_feed(
    changes: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    aliases: DataFrame,
    partners: DataFrame,
    cfg: StockFeedConfig = StockFeedConfig(),
) -> DataFrame:
    """The rows one feed run sends: oldest ``cfg.k`` per enabled feed."""
    spark = changes.sparkSession
    regions = warehouse_regions(spark, cfg)
    rows = regional_stock(changes, stock, products, aliases, partners, regions, cfg.channel_ref)
    sent = oldest_per_feed(rows, feed_regions(spark, cfg), cfg.k)
    return sent.select("feed", *FEED_COLUMNS)


def acknowledge(changes: DataFrame, sent: DataFrame, regions: DataFrame, one_run: bool = True) -> DataFrame:
    """The queue after a run: every marker of a sent product in the sent row's region goes,
    whatever its time; all other markers stay.

    What one run sent is bounded by k rows per feed, so its keys are broadcast.
    """
    acked = sent.select("product_id", "region").distinct().join(regions, "region").select("product_id", "warehouse_id")
    return changes.join(F.broadcast(acked) if one_run else acked, ["product_id", "warehouse_id"], "left_anti")


def stock_feed_bodies(feed_rows: DataFrame, message: tuple[str, ...] = ("feed",)) -> DataFrame:
    """One CSV document per non-empty feed: header, rows in feed order, CRLF line ends.

    A feed holds at most k rows, so gathering its lines into one row is bounded. The columns
    ``message`` tell messages apart where ``feed_rows`` come from several runs.
    """
    line = csv_line(
        F.col("product_id"),
        F.col("potential_qty").cast("decimal(28,3)").cast("string"),
        F.col("default_code"),
        F.col("region"),
        F.date_format("date_added", "yyyy-MM-dd HH:mm:ss"),
        F.col("colour"),
    )
    keyed = feed_rows.select(
        *message,
        F.struct(
            F.col("date_added").isNull().alias("undated"),
            F.col("date_added"),
            F.col("product_id"),
            F.col("region"),
            F.col("default_code").isNull().alias("no_sku"),
            F.col("default_code"),
            line.alias("line"),
        ).alias("entry"),
    )
    header = csv_header(FEED_COLUMNS)
    return keyed.groupBy(*message).agg(
        F.count(F.lit(1)).alias("rows"),
        F.concat(
            F.lit(header + "\r\n"),
            F.array_join(F.transform(F.sort_array(F.collect_list("entry")), lambda e: e["line"]), "\r\n"),
            F.lit("\r\n"),
        ).alias("body"),
    )


# CSV writer settings matching the feed message format: header, minimal quoting with
# doubled quotes, empty fields for nulls, CRLF line ends and plain timestamps.
FEED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_feed_files(feed_rows: DataFrame, path: str) -> None:
    """Write the feed rows as CSV files, one folder per feed, rows in feed order."""
    ordered = feed_rows.select("feed", *FEED_COLUMNS).repartition("feed").sortWithinPartitions("feed", *feed_order())
    ordered.write.mode("overwrite").options(**FEED_CSV_OPTIONS).partitionBy("feed").csv(path)
