"""Price publication: cached prices -> per-customer chunked JSON documents and a manifest.

Documents are built once per price list (chunked SKU maps) and joined to the requests
that use the list at the end, so a list shared by many customers is serialised and stored once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelsync.config import ROUTE_PRICE_REQUEST, PriceConfig
from channelsync.functions.ordered import positions_within, running_totals
from channelsync.operators.orders import partners_by_ref

INVALID_SKUS = ("", "NULL")
# So many documents of a price list meet the list's requests together.
PART_DOCUMENTS = 8


def sellable_products(products: DataFrame) -> DataFrame:
    """Products the channel can sell: a real SKU, a stockable template, all active."""
    return products.filter(
        F.col("default_code").isNotNull()
        & ~F.col("default_code").isin(*INVALID_SKUS)
        & (F.col("template_type") == "product")
        & F.col("active")
        & F.col("template_active")
    )


def pricelist_sku_set(price_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sellable SKUs of each list, with the number of products behind each."""
    members = price_lines.select("pricelist_id", "product_id").distinct()
    return (
        members.join(sellable_products(products).select("product_id", "default_code"), "product_id")
        .groupBy("pricelist_id", F.col("default_code").alias("sku"))
        .agg(F.count_distinct("product_id").alias("products"))
    )


def price_requests(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("route") == ROUTE_PRICE_REQUEST).select(
        "message_id", F.col("external_id").alias("customer_ref"), "received_at"
    )


def price_targets(requests: DataFrame, partners: DataFrame, pricelists: DataFrame) -> DataFrame:
    """Account, price list and channel company of each request, or the first missing one."""
    account = partners_by_ref(partners).withColumnRenamed("account", "customer_ref")
    details = partners.select(
        "partner_id", F.col("pricelist_id").alias("__list"), F.col("company_gid").alias("__gid")
    )
    known_lists = pricelists.select(F.col("pricelist_id").alias("__list"), F.lit(True).alias("__list_ok"))
    resolved = (
        requests.join(account, "customer_ref", "left")
        .join(details, "partner_id", "left")
        .join(known_lists, "__list", "left")
    )
    reason = (
        F.when(F.col("partner_id").isNull(), "no_partner")
        .when(F.col("__list_ok").isNull(), "no_pricelist")
        .when(F.coalesce(F.col("__gid"), F.lit("")) == "", "no_company")
    )
    return resolved.withColumn("reason", reason).select(
        "message_id",
        "customer_ref",
        "partner_id",
        F.when(F.col("__list_ok"), F.col("__list")).alias("pricelist_id"),
        F.when(F.col("reason").isNull(), F.col("__gid")).alias("company_gid"),
        "reason",
        "received_at",
    )


def price_list_lines(price_lines: DataFrame, products: DataFrame, cfg: PriceConfig = PriceConfig()) -> DataFrame:
    """Cache lines whose product exists with a SKU, optionally limited to a channel list."""
    lines = price_lines.join(
        products.filter(F.col("default_code").isNotNull()).select("product_id", F.col("default_code").alias("sku")),
        "product_id",
    )
    if cfg.channel_list is not None:
        members = price_lines.filter(F.col("pricelist_id") == cfg.channel_list).select("product_id").distinct()
        lines = lines.join(members, "product_id", "left_semi")
    return lines


def price_list_verdicts(pricelists: DataFrame, lines: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per list: its lines and SKUs, and the first reason it cannot be published."""
    with_ref = lines.join(carriers.select("carrier_id", "ref"), "carrier_id", "left")
    stats = with_ref.groupBy("pricelist_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sku").alias("skus"),
        F.count_if(F.col("fixed_price").isNull()).alias("__null_prices"),
        F.count_if(F.coalesce(F.col("ref"), F.lit("")) == "").alias("__bad_carriers"),
    )
    joined = pricelists.select("pricelist_id").join(stats, "pricelist_id", "left")
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    reason = (
        F.when(F.col("__null_prices") > 0, "null_price")
        .when(lines_n == 0, "no_lines")
        .when(F.col("__bad_carriers") > 0, "carrier_without_ref")
    )
    return joined.select(
        "pricelist_id",
        lines_n.alias("lines"),
        F.coalesce(F.col("skus"), F.lit(0)).cast("bigint").alias("skus"),
        reason.alias("reason"),
    )


def price_matrix(lines: DataFrame, verdicts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Price per (list, SKU, carrier ref) of publishable lists; the lowest line_id wins."""
    publishable = verdicts.filter(F.col("reason").isNull()).select("pricelist_id")
    return (
        lines.join(publishable, "pricelist_id", "left_semi")
        .join(carriers.select("carrier_id", F.col("ref").alias("carrier_ref")), "carrier_id")
        .groupBy("pricelist_id", "sku", "carrier_ref")
        .agg(F.min_by(F.struct("fixed_price", "line_id", "write_date"), "line_id").alias("__w"))
        .select("pricelist_id", "sku", "carrier_ref", F.col("__w.fixed_price").alias("price"), "__w.line_id", "__w.write_date")
    )


def price_chunks(matrix: DataFrame, chunk_size: int) -> DataFrame:
    """Each list's SKUs in code-point order, cut into runs of ``chunk_size`` numbered from 0.

    Positions come from range partitions, so a list as large as the catalogue is still
    numbered by many tasks.
    """
    skus = matrix.select("pricelist_id", "sku").distinct()
    numbered = positions_within(skus, ["pricelist_id"], ["sku"], "__pos")
    return numbered.select("pricelist_id", "sku", F.floor(F.col("__pos") / chunk_size).cast("int").alias("chunk_no"))


def delivery_methods(partners: DataFrame, carriers: DataFrame) -> DataFrame:
    """Refs of each account's carriers in list order; unknown carriers are left out."""
    refs = (
        partners.select("partner_id", F.posexplode("carrier_ids").alias("__pos", "carrier_id"))
        .join(carriers.select("carrier_id", "ref"), "carrier_id")
        .groupBy("partner_id")
        .agg(F.sort_array(F.collect_list(F.struct("__pos", "ref"))).alias("__m"))
        .select("partner_id", F.transform("__m", lambda e: e["ref"]).alias("delivery_methods"))
    )
    return refs


def accepted_requests(targets: DataFrame, verdicts: DataFrame) -> DataFrame:
    publishable = verdicts.filter(F.col("reason").isNull()).select("pricelist_id")
    return targets.filter(F.col("reason").isNull()).join(publishable, "pricelist_id", "left_semi")


def request_headers(
    accepted: DataFrame,
    partners: DataFrame,
    carriers: DataFrame,
    pricelists: DataFrame,
    currencies: DataFrame,
    clock: dt.datetime,
) -> DataFrame:
    """What a manifest says of each accepted request itself: date, currency and delivery methods."""
    currency = pricelists.select("pricelist_id", "currency_id").join(
        currencies.select("currency_id", F.col("name").alias("currency_code"), F.col("symbol").alias("currency_symbol")),
        "currency_id",
        "left",
    )
    methods = delivery_methods(partners, carriers)
    return (
        accepted.select("message_id", "partner_id", "pricelist_id", "company_gid")
        .join(methods, "partner_id", "left")
        .join(currency, "pricelist_id", "left")
        .select(
            "message_id",
            F.lit(clock.strftime("%Y-%m-%d %H:%M")).alias("date"),
            "currency_code",
            "currency_symbol",
            F.coalesce("delivery_methods", F.array().cast("array<string>")).alias("delivery_methods"),
            "pricelist_id",
            "company_gid",
        )
    )


def chunk_bounds(chunks: DataFrame) -> DataFrame:
    """First and last SKU of each chunk."""
    return chunks.groupBy("pricelist_id", "chunk_no").agg(F.min("sku").alias("first"), F.max("sku").alias("last"))


def price_manifest(headers: DataFrame, bounds: DataFrame) -> DataFrame:
    """One manifest row per (request, chunk) with the header fields repeated."""
    return headers.join(bounds, "pricelist_id").select(
        "message_id", "chunk_no", "first", "last", "date", "currency_code", "currency_symbol", "delivery_methods",
        "pricelist_id", "company_gid",
    )


def _by_sku(a, b):
    """Comparator on the ``sku`` field; structs holding maps have no natural order."""
    return F.when(a["sku"] < b["sku"], -1).when(a["sku"] > b["sku"], 1).otherwise(0)


def chunk_documents(matrix: DataFrame, chunks: DataFrame) -> DataFrame:
    """JSON {sku: {carrier_ref: price}} per (list, chunk), built once per list."""
    per_sku = matrix.groupBy("pricelist_id", "sku").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("carrier_ref", "price")))).alias("prices")
    )
    return (
        per_sku.join(chunks, ["pricelist_id", "sku"])
        .groupBy("pricelist_id", "chunk_no")
        .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("sku", "prices")), _by_sku))).alias("value"))
    )


def list_documents(chunk_docs: DataFrame, bounds: DataFrame, cfg: PriceConfig = PriceConfig()) -> DataFrame:
    """Each price list's documents without their receivers: one per chunk, then the manifest.

    A manifest has no ``value`` yet but ``data``, the bounds of all chunks, as the rest of it
    differs between requests.
    """
    chunk_rows = chunk_docs.select(
        "pricelist_id",
        F.concat(F.lit(cfg.key_prefix), F.col("chunk_no").cast("string")).alias("key"),
        "value",
        F.col("chunk_no").alias("send_order"),
    )
    masters = bounds.groupBy("pricelist_id").agg(
        F.lit(cfg.key_prefix + "master").alias("key"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("chunk_no", F.struct("first", "last"))))).alias("data"),
        F.count(F.lit(1)).cast("int").alias("send_order"),
    )
    return chunk_rows.unionByName(masters, allowMissingColumns=True).select(
        "pricelist_id",
        F.lit(cfg.namespace).alias("namespace"),
        "key",
        F.lit(cfg.doc_type).alias("type"),
        "value",
        "data",
        "send_order",
    )


def price_documents(
    headers: DataFrame, documents: DataFrame, by: tuple[str, ...] = ("pricelist_id",), partitions: int | None = None
) -> DataFrame:
    """Outbox rows: every document of its list, the manifest last, per accepted request.

    ``by`` are the columns that tell which documents a request gets. Requests come to a few documents
    at a time, and rows with whole documents are made last and never move. All rows of a document
    follow each other, so a columnar file can hold its text once; with ``partitions``, the
    documents are dealt into so many.
    """
    chunk_docs = documents.filter(F.col("data").isNull()).withColumn("__part", F.floor(F.col("send_order") / PART_DOCUMENTS))
    masters = documents.filter(F.col("data").isNotNull())
    last_part = F.floor((F.col("send_order") - 1) / PART_DOCUMENTS)
    parts = masters.select(*by, F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("__part"))
    receivers = headers.select(*by, "message_id", "company_gid").join(parts, list(by))
    if partitions:
        chunk_docs, receivers = (side.repartition(partitions, *by, "__part") for side in (chunk_docs, receivers))
    manifest = F.struct(
        "date",
        "delivery_methods",
        F.struct(F.col("currency_code").alias("code"), F.col("currency_symbol").alias("symbol")).alias("currency"),
        "data",
    )
    master_rows = headers.join(masters, list(by)).withColumn("value", F.to_json(manifest, {"ignoreNullFields": "false"}))
    columns = ["message_id", F.col("company_gid").alias("owner"), "namespace", "key", "type", "value", "send_order"]
    # A merge join goes through the documents one by one, each with all of its receivers.
    return chunk_docs.hint("merge").join(receivers, [*by, "__part"]).select(*columns).unionByName(master_rows.select(*columns))


def price_rejects(targets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Requests that cannot be published, with the request's or its list's reason."""
    joined = targets.join(
        verdicts.select("pricelist_id", F.col("reason").alias("__list_reason")), "pricelist_id", "left"
    )
    reason = F.coalesce(F.col("reason"), F.col("__list_reason"))
    return joined.filter(reason.isNotNull()).select("message_id", "customer_ref", reason.alias("reason"))


def price_gaps(headers: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per published request and delivery method: SKUs of the list with no price for it."""
    totals = matrix.groupBy("pricelist_id").agg(F.count_distinct("sku").alias("skus"))
    present = matrix.groupBy("pricelist_id", F.col("carrier_ref").alias("method")).agg(
        F.count_distinct("sku").alias("__priced")
    )
    methods = (
        headers.select("message_id", "pricelist_id", F.explode("delivery_methods").alias("method"))
        .filter(F.col("method").isNotNull())
        .distinct()
    )
    return (
        methods.join(totals, "pricelist_id")
        .join(present, ["pricelist_id", "method"], "left")
        .select(
            "message_id",
            "method",
            "skus",
            (F.col("skus") - F.coalesce(F.col("__priced"), F.lit(0))).cast("bigint").alias("missing"),
        )
    )


def stale_account_prices(accepted: DataFrame, matrix: DataFrame) -> DataFrame:
    """Accounts with prices that changed after the account's last published request.

    A list's changes are counted once, as running totals over time, and each account reads its
    answer there; the accounts of a list never meet all of its prices.
    """
    accounts = accepted.groupBy("partner_id", "pricelist_id").agg(F.max("received_at").alias("last_published_at"))
    changes = matrix.filter(F.col("write_date").isNotNull())
    prices = changes.groupBy("pricelist_id", F.col("write_date").alias("at")).agg(F.count(F.lit(1)).alias("prices"))
    skus = (
        changes.groupBy("pricelist_id", "sku").agg(F.max("write_date").alias("at"))
        .groupBy("pricelist_id", "at").agg(F.count(F.lit(1)).alias("skus"))
    )
    asked = accounts.select("pricelist_id", F.col("last_published_at").alias("at")).distinct()
    moments = (
        prices.unionByName(skus, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
        .groupBy("pricelist_id", "at").agg(F.sum("prices").alias("prices"), F.sum("skus").alias("skus"))
    )
    so_far = running_totals(moments, ["pricelist_id"], ["at"], {"__prices_then": "prices", "__skus_then": "skus"})
    whole = changes.groupBy("pricelist_id").agg(
        F.count(F.lit(1)).alias("__prices"), F.count_distinct("sku").alias("__skus"), F.max("write_date").alias("last_change_at")
    )
    return (
        accounts.join(so_far.withColumnRenamed("at", "last_published_at"), ["pricelist_id", "last_published_at"])
        .join(whole, "pricelist_id")
        .filter(F.col("last_change_at") > F.col("last_published_at"))
        .select(
            "partner_id", "pricelist_id", "last_published_at",
            (F.col("__prices") - F.col("__prices_then")).alias("changed_prices"),
            (F.col("__skus") - F.col("__skus_then")).alias("changed_skus"),
            "last_change_at",
        )
    )


def approx_distinct_skus_per_list(price_lines: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and a HyperLogLog estimate of distinct SKUs per list."""
    return (
        price_lines.join(products.select("product_id", "default_code"), "product_id", "left")
        .groupBy("pricelist_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("default_code", rsd).cast("double").alias("skus"),
        )
    )
