"""Catalogue quality checks between the back office and the channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.functions.text import gid_number
from channelsync.operators.stock import channel_partners, channel_sku_map
from channelsync.sources.variants import variant_edges


def sku_quality_report(products: DataFrame) -> DataFrame:
    """Products whose SKU would break channel matching, with the first issue found."""
    sharing = products.filter(F.col("default_code").isNotNull()).groupBy("default_code").agg(
        F.count(F.lit(1)).alias("sharing")
    )
    code = F.col("default_code")
    issue = (
        F.when(code.isNull(), "missing")
        .when(code.rlike(r"^\s*$"), "blank")
        .when(code == "NULL", "null_text")
        .when(code.rlike(r"^\s|\s$"), "untrimmed")
        .when(F.col("sharing") > 1, "duplicate")
    )
    return (
        products.select("product_id", "default_code")
        .join(sharing, "default_code", "left")
        .select(
            "product_id",
            "default_code",
            issue.alias("issue"),
            F.coalesce(F.col("sharing"), F.lit(0)).cast("bigint").alias("sharing"),
        )
        .filter(F.col("issue").isNotNull())
    )


def alias_conflicts(aliases: DataFrame, partners: DataFrame, products: DataFrame, channel_ref: str) -> DataFrame:
    """Channel aliases that double feed rows or hide products from price-list checks."""
    chan = aliases.join(channel_partners(partners, channel_ref), "partner_id", "left_semi")
    several = (
        chan.filter(F.col("name").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("name").alias("__names"), F.count(F.lit(1)).alias("alias_rows"))
        .filter(F.col("__names") > 1)
        .select("product_id", F.lit("several_aliases").alias("issue"), "alias_rows")
    )
    twice = (
        chan.groupBy("product_id", "partner_id", "name")
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .groupBy("product_id")
        .agg(F.sum("__n").cast("bigint").alias("alias_rows"))
        .select("product_id", F.lit("stored_twice").alias("issue"), "alias_rows")
    )
    null_name = (
        chan.filter(F.col("name").isNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("alias_rows"))
        .select("product_id", F.lit("null_name").alias("issue"), "alias_rows")
    )
    codes = products.filter(F.col("default_code").isNotNull()).groupBy(F.col("default_code").alias("name")).agg(
        F.min("product_id").alias("__least"), F.max("product_id").alias("__greatest")
    )
    other = (
        chan.join(codes, "name")
        .filter((F.col("__least") != F.col("product_id")) | (F.col("__greatest") != F.col("product_id")))
        .groupBy("product_id")
        .agg(F.count_distinct("alias_id").alias("alias_rows"))
        .select("product_id", F.lit("alias_is_other_sku").alias("issue"), "alias_rows")
    )
    return several.unionByName(twice).unionByName(null_name).unionByName(other)


def catalogue_orphans(flat: DataFrame, products: DataFrame, aliases: DataFrame) -> DataFrame:
    """Channel SKUs that match no back-office SKU or alias."""
    known = products.select(F.col("default_code").alias("channel_sku")).unionByName(
        aliases.select(F.col("name").alias("channel_sku"))
    ).filter(F.col("channel_sku").isNotNull())
    return (
        flat.filter(F.col("error").isNull())
        .join(known, "channel_sku", "left_anti")
        .groupBy("channel_sku")
        .agg(
            F.count_distinct("variant_id").alias("variants"),
            F.count(F.lit(1)).alias("responses"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def duplicate_channel_skus(responses: DataFrame) -> DataFrame:
    """Normalised SKUs the channel answers with more than one distinct variant."""
    nodes = (
        responses.filter(F.col("status_code") == 200)
        .select(F.explode(variant_edges(F.col("body"))).alias("e"))
        .select(
            F.lower(F.trim(F.col("e.node.sku"))).alias("sku_key"),
            gid_number(F.col("e.node.id")).alias("variant_id"),
        )
        .filter(F.col("variant_id").isNotNull())
        .distinct()
    )
    return (
        nodes.groupBy("sku_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("variant_id")).alias("variant_ids"))
        .filter(F.col("variants") > 1)
    )


def full_catalogue_drift(
    products: DataFrame,
    stock: DataFrame,
    aliases: DataFrame,
    partners: DataFrame,
    matches: DataFrame,
    uk_warehouses: tuple[int, ...],
    channel_ref: str,
) -> DataFrame:
    """UK stock of every published product against the channel's latest level."""
    uk = (
        stock.filter(F.col("warehouse_id").isin(list(uk_warehouses)) & F.col("potential_qty").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("potential_qty").alias("__qty"))
        .join(products.filter(F.col("channel_published")).select("product_id"), "product_id", "left_semi")
    )
    skus = channel_sku_map(products, aliases, partners, channel_ref)
    rows = uk.join(skus, "product_id").join(
        matches.select(F.col("sku").alias("channel_sku"), "status", "available"), "channel_sku", "left"
    )
    matched = F.col("status") == "matched"
    uk_qty = F.col("__qty").cast("bigint")
    return rows.select(
        "product_id",
        "channel_sku",
        uk_qty.alias("uk_qty"),
        F.when(matched, F.col("available")).alias("current"),
        F.when(matched, uk_qty - F.col("available")).alias("delta"),
        F.coalesce(F.col("status"), F.lit("not_asked")).alias("status"),
    )
