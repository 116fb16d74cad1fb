"""Catalogue checks and channel lookups as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelsync.config import DEFAULT_REGIONS, ReconcileConfig, StockFeedConfig
from channelsync.operators import catalogue as ops
from channelsync.sources import variants
from channelsync.sources.tables import Tables


def flatten_variant_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.flatten_variant_responses(Tables(spark, tables_dir).variant_responses)


def sku_variant_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return variants.sku_variant_match(t.variant_responses, ReconcileConfig().location).select(
        "sku", "response_id", "status", "variant_id", "inventory_item_id", "item_gid_b64", "available"
    )


def sku_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sku_quality_report(Tables(spark, tables_dir).products)


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.alias_conflicts(t.aliases, t.partners, t.products, StockFeedConfig().channel_ref)


def catalogue_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.catalogue_orphans(variants.flatten_variant_responses(t.variant_responses), t.products, t.aliases)


def duplicate_channel_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_channel_skus(Tables(spark, tables_dir).variant_responses)


def full_catalogue_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    matches = variants.sku_variant_match(t.variant_responses, ReconcileConfig().location)
    return ops.full_catalogue_drift(
        t.products, t.stock_levels, t.aliases, t.partners, matches, DEFAULT_REGIONS["UK"], StockFeedConfig().channel_ref
    )
