"""Order import: flat order-line messages -> validated sales orders with promised dates.

Lines are enriched by joins (product, stock, purchase orders, partner, address) and
reduced once per order, keyed by (message_id, client_order_ref). Every rule that the
back office applies one order at a time becomes a column expression over all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelsync.config import OrderConfig
from channelsync.functions.dates import (
    REQUESTED_DATE_PATTERN,
    add_business_days,
    apply_cutoff,
    parse_requested_date,
)
from channelsync.functions.ordered import next_at_or_after, running_totals

ORDER_KEY = ["message_id", "client_order_ref"]

# Orders in the sequence in which they arrived.
ARRIVAL = ("received_at", "message_id", "first_line_no")
PART = 16  # letters by which postcodes are looked up in one another

# Header fields an order takes from its first line.
HEADER_FIELDS = [
    "account", "contact", "company", "street", "street2", "city", "state", "postcode",
    "country", "phone", "mobile", "email", "commitment_date", "shipping_title",
    "shipping_price", "delivery_instructions",
]


def order_headers(lines: DataFrame, *also: Column) -> DataFrame:
    """One header per (message_id, client_order_ref) from its lowest line, plus its last SKU.

    ``also`` names further aggregates over an order's lines.
    """
    line_value = F.col("qty") * F.col("price")
    agg = lines.groupBy(*ORDER_KEY).agg(
        F.min("received_at").alias("received_at"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.struct(*HEADER_FIELDS), "line_no").alias("__h"),
        F.max_by("sku", "line_no").alias("last_sku"),
        F.count_if(line_value.isNull()).alias("__unpriced"),
        F.sum(line_value).alias("value_sum"),
        *also,
    )
    return agg.select(
        *ORDER_KEY,
        "received_at",
        "first_line_no",
        "last_line_no",
        "lines",
        *[F.col("__h")[c].alias(c) for c in HEADER_FIELDS],
        "last_sku",
        F.when(F.col("__unpriced") == 0, F.col("value_sum")).alias("order_value"),
        "value_sum",
        *agg.columns[agg.columns.index("value_sum") + 1 :],
    )


def products_by_sku(products: DataFrame) -> DataFrame:
    """The lowest product_id per exact default_code, with the fields orders need."""
    return (
        products.filter(F.col("default_code").isNotNull())
        .groupBy("default_code")
        .agg(
            F.min_by(
                F.struct("product_id", "brand", "availability_classification", "sale_route_id"), "product_id"
            ).alias("__p")
        )
        .select(
            F.col("default_code").alias("sku"),
            F.col("__p.product_id").alias("product_id"),
            F.col("__p.brand").alias("brand"),
            F.col("__p.availability_classification").alias("supply_class"),
            F.col("__p.sale_route_id").alias("sale_route_id"),
        )
    )


def order_line_products(lines: DataFrame, products: DataFrame, cfg: OrderConfig = OrderConfig()) -> DataFrame:
    """The lines with their product (by exact SKU), fulfilment route and line status."""
    joined = lines.join(products_by_sku(products), "sku", "left")
    route = F.when(F.col("brand") == cfg.special_brand, F.lit(cfg.special_route_id).cast("bigint")).otherwise(
        F.col("sale_route_id")
    )
    status = (
        F.when(F.col("product_id").isNull(), "unknown_product")
        .when(F.col("qty").isNull(), "bad_quantity")
        .otherwise("ok")
    )
    return joined.select(
        *lines.columns,
        "product_id",
        F.when(F.col("product_id").isNotNull(), route).alias("route_id"),
        "brand",
        "supply_class",
        status.alias("line_status"),
    )


def available_to_promise(stock: DataFrame, warehouses: tuple[int, ...]) -> DataFrame:
    """Sum over the order warehouses of max(potential_qty, 0); unknown counts as 0."""
    clamped = F.greatest(F.coalesce(F.col("potential_qty"), F.lit(0)), F.lit(0))
    return (
        stock.filter(F.col("warehouse_id").isin(list(warehouses)))
        .groupBy("product_id")
        .agg(F.sum(clamped).cast("decimal(28,3)").alias("available"))
    )


def next_purchase_dates(keys: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Earliest purchase-order due date at or after each (product_id, received_at).

    A forward as-of join over range partitions, so a product with many orders and many
    purchase orders never meets them pairwise.
    """
    return next_at_or_after(keys, purchase_orders, "product_id", "received_at", "due_at", "next_po_at")


def order_line_shortages(line_products: DataFrame, atp: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Stocked lines whose truncated quantity exceeds the stock available to promise."""
    stocked = line_products.filter((F.col("line_status") == "ok") & (F.col("supply_class") == "stocked"))
    checked = stocked.join(atp, "product_id", "left").withColumn(
        "available", F.coalesce(F.col("available"), F.lit(0).cast("decimal(28,3)"))
    )
    short = checked.filter(F.col("available") < F.col("qty").cast("bigint"))
    dates = next_purchase_dates(short, purchase_orders)
    return short.join(dates, ["product_id", "received_at"], "left").select(
        "message_id", "line_no", "client_order_ref", "product_id", "sku", "qty", "available", "next_po_at",
        "received_at",
    )


def delivery_rule(title, rules) -> tuple:
    """(carrier_ref, lead_days) of the first rule whose text occurs in the title, else nulls."""
    carrier = lead = None
    for text, ref, days in rules:
        hit = title.contains(text)
        carrier = F.when(hit, F.lit(ref)) if carrier is None else carrier.when(hit, F.lit(ref))
        lead = F.when(hit, F.lit(days)) if lead is None else lead.when(hit, F.lit(days))
    return carrier, lead


def orders_to_check(line_products: DataFrame, cfg: OrderConfig = OrderConfig()) -> DataFrame:
    """The header of each order with its delivery method and the first line that can't be taken.

    carrier_ref and lead_days come from the shipping title; the last line's brand can override
    the lead. All of it is gathered in one pass over the lines.
    """
    bad = F.when(F.col("line_status") != "ok", F.struct("line_no", "line_status"))
    headers = order_headers(
        line_products,
        F.max_by(F.struct("brand", "supply_class"), "line_no").alias("__last"),
        F.min(bad).alias("__bad"),
    )
    carrier, lead = delivery_rule(F.col("shipping_title"), cfg.delivery_rules)
    special = F.when(F.col("__last.supply_class") == "manufactured", cfg.special_lead_manufactured).otherwise(
        cfg.special_lead_other
    )
    is_special = F.coalesce(F.col("__last.brand") == cfg.special_brand, F.lit(False))
    return headers.select(
        *[c for c in headers.columns if not c.startswith("__")],
        carrier.cast("string").alias("carrier_ref"),
        F.when(is_special, special).otherwise(lead).cast("int").alias("lead_days"),
        F.col("__bad.line_no").cast("int").alias("bad_line_no"),
        F.col("__bad.line_status").alias("bad_line_status"),
    )


def partners_by_ref(partners: DataFrame) -> DataFrame:
    """The lowest partner_id per exact account ref."""
    return (
        partners.filter(F.col("ref").isNotNull())
        .groupBy(F.col("ref").alias("account"))
        .agg(F.min("partner_id").alias("partner_id"))
    )


def order_verdicts(orders: DataFrame, partners: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Confirm each of the orders of ``orders_to_check`` or give its first failing check.

    The duplicate rule needs the other checks first: an order is a duplicate when an
    earlier order (by received_at, then message_id) with the same partner and reference
    passes all of them. The earliest passing order per key comes from a grouped minimum
    joined back, which pre-aggregates even a very hot key. ``accepted`` holds orders
    confirmed by earlier runs (partner_id, client_order_ref); any of them makes a new
    order with the same key a duplicate.
    """
    requested_ok = (F.col("commitment_date") == "") | (
        F.col("commitment_date").rlike(REQUESTED_DATE_PATTERN) & parse_requested_date(F.col("commitment_date")).isNotNull()
    )
    checked = (
        orders.join(partners_by_ref(partners), "account", "left")
        .withColumn(
            "__own",
            F.when(F.col("bad_line_status").isNotNull(), F.col("bad_line_status"))
            .when(F.col("carrier_ref").isNull(), "no_delivery_type")
            .when(~requested_ok, "bad_requested_date")
            .when(F.coalesce(F.col("value_sum") == 0, F.lit(False)), "zero_value"),
        )
        .withColumn("__rank", F.struct("received_at", "message_id"))
    )
    first_pass = (
        checked.filter(F.col("partner_id").isNotNull() & F.col("__own").isNull())
        .groupBy("partner_id", "client_order_ref")
        .agg(F.min("__rank").alias("__first"))
    )
    judged = checked.join(first_pass, ["partner_id", "client_order_ref"], "left")
    seen_before = F.coalesce(F.col("__first") < F.col("__rank"), F.lit(False))
    if accepted is not None:
        earlier = accepted.select("partner_id", "client_order_ref").distinct().withColumn("__accepted", F.lit(True))
        judged = judged.join(earlier, ["partner_id", "client_order_ref"], "left")
        seen_before = seen_before | F.coalesce(F.col("__accepted"), F.lit(False))
    reason = (
        F.when(F.col("partner_id").isNull(), "unknown_partner")
        .when(seen_before, "duplicate")
        .otherwise(F.col("__own"))
    )
    return judged.withColumn("reason", reason).select(
        *ORDER_KEY,
        "partner_id",
        F.when(F.col("reason").isNull(), "confirmed").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("reason").isin("unknown_product", "bad_quantity"), F.col("bad_line_no")).alias("bad_line_no"),
    )


def promised_dates(orders: DataFrame, shortages: DataFrame, cfg: OrderConfig = OrderConfig()) -> DataFrame:
    """Cutoff, back-order date, business-day lead time, then the requested date if later."""
    backorder = shortages.groupBy(*ORDER_KEY).agg(F.max("next_po_at").alias("__po"))
    start = apply_cutoff(F.col("received_at"), cfg.cutoff)
    staged = (
        orders.filter(F.col("lead_days").isNotNull())
        .join(backorder, ORDER_KEY, "left")
        .withColumn("start_at", start)
        .withColumn("backorder_at", F.greatest("start_at", "__po"))
        .withColumn("computed_at", add_business_days(F.col("backorder_at"), F.col("lead_days")))
        .withColumn("requested_at", parse_requested_date(F.col("commitment_date")))
    )
    promised = F.when(F.col("requested_at") > F.col("computed_at"), F.col("requested_at")).otherwise(
        F.col("computed_at")
    )
    return staged.select(
        *ORDER_KEY, "start_at", "backorder_at", "lead_days", "computed_at", "requested_at",
        promised.alias("promised_at"),
    )


def backorder_notes(shortages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Notes for short lines of confirmed orders: the purchase date, or that none exists."""
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY)
    short = shortages.join(confirmed, ORDER_KEY, "left_semi")
    date_text = F.coalesce(F.date_format("next_po_at", "yyyy-MM-dd HH:mm:ss"), F.lit("0"))
    notes = F.array(
        F.struct(F.lit(0).alias("note_no"), F.concat(F.lit("PO Date: "), date_text, F.lit("!")).alias("note")),
        F.when(
            F.col("next_po_at").isNull(),
            F.struct(F.lit(1).alias("note_no"), F.concat(F.lit("No PO found for: "), F.col("sku"), F.lit("!")).alias("note")),
        ),
    )
    return short.select("message_id", "line_no", F.explode(F.array_compact(notes)).alias("n")).select(
        "message_id", "line_no", F.col("n.note_no").cast("int").alias("note_no"), F.col("n.note")
    )


def _address_key() -> list:
    return [F.lower(F.col("contact")), F.col("postcode"), F.col("company"), F.col("street"), F.col("phone")]


# What a new delivery address takes from the header of the order that creates it.
ADDRESS_FIELDS = ["contact", "company", "street", "street2", "city", "state", "postcode", "country", "phone", "mobile", "email"]


def with_created_addresses(partners: DataFrame, created: DataFrame) -> DataFrame:
    """The partners' address columns, and those of the addresses that earlier imports created."""
    columns = ["partner_id", "type", "is_direct", "company_name", "street", "phone", "name", "zip"]
    return partners.select(*columns).unionByName(
        created.select(
            F.col("address_id").alias("partner_id"), F.lit("delivery").alias("type"), F.lit(True).alias("is_direct"),
            F.col("company").alias("company_name"), "street", "phone", F.col("contact").alias("name"),
            F.col("postcode").alias("zip"),
        )
    )


def delivery_addresses(partners: DataFrame) -> DataFrame:
    return partners.filter((F.col("type") == "delivery") & F.col("is_direct")).select(
        F.col("partner_id").alias("address_id"),
        F.col("company_name").alias("company"),
        "street",
        "phone",
        F.lower(F.col("name")).alias("__lname"),
        F.lower(F.col("zip")).alias("__lzip"),
    )


def match_existing_addresses(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Lowest matching delivery address per order: exact company, street and phone,
    case-blind name, and a stored postcode containing the order's (literal match)."""
    keyed = orders.select(*ORDER_KEY, "company", "street", "phone", F.lower("contact").alias("__lname"), "postcode")
    matches = keyed.join(delivery_addresses(partners), ["company", "street", "phone", "__lname"]).filter(
        F.col("__lzip").contains(F.lower(F.col("postcode")))
    )
    return matches.groupBy(*ORDER_KEY).agg(F.min("address_id").alias("address_id"))


def delivery_address_links(verdicts: DataFrame, headers: DataFrame, partners: DataFrame) -> DataFrame:
    """Existing address of each confirmed order, or is_new when one must be created."""
    confirmed = headers.join(verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY), ORDER_KEY, "left_semi")
    found = match_existing_addresses(confirmed, partners)
    return confirmed.join(found, ORDER_KEY, "left").select(
        *ORDER_KEY,
        "address_id",
        F.col("address_id").isNull().alias("is_new"),
        F.sha2(F.to_json(F.struct(*_address_key())), 256).alias("new_address_key"),
        *[c for c in HEADER_FIELDS if c not in ("commitment_date", "shipping_title", "shipping_price", "delivery_instructions")],
        "received_at",
        "first_line_no",
    )


def new_delivery_addresses(links: DataFrame) -> DataFrame:
    """One address to create per distinct missed key, from the earliest order's header."""
    new = links.filter(F.col("is_new"))
    return new.groupBy("new_address_key").agg(
        F.min_by(F.struct(*ADDRESS_FIELDS), F.struct(*ARRIVAL)).alias("__a"),
        F.count(F.lit(1)).alias("orders"),
    ).select("new_address_key", *[F.col("__a")[c].alias(c) for c in ADDRESS_FIELDS], "orders")


def assemble_orders(
    verdicts: DataFrame,
    orders: DataFrame,
    line_products: DataFrame,
    promised: DataFrame,
    links: DataFrame,
    cfg: OrderConfig = OrderConfig(),
) -> DataFrame:
    """One sales order per confirmed order with its lines in file order."""
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY, "partner_id")
    lines = (
        line_products.join(confirmed.select(*ORDER_KEY), ORDER_KEY, "left_semi")
        .groupBy(*ORDER_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("line_no").cast("int").alias("line_ref"),
                        F.col("product_id"),
                        F.col("qty"),
                        F.col("price").alias("price_unit"),
                        F.col("route_id"),
                    )
                )
            ).alias("lines")
        )
    )
    return (
        confirmed.join(orders.select(*ORDER_KEY, "shipping_price", "delivery_instructions", "carrier_ref"), ORDER_KEY)
        .join(promised.select(*ORDER_KEY, "promised_at"), ORDER_KEY, "left")
        .join(links.select(*ORDER_KEY, "address_id"), ORDER_KEY, "left")
        .join(lines, ORDER_KEY, "left")
        .select(
            *ORDER_KEY,
            "partner_id",
            F.col("address_id").alias("shipping_address_id"),
            "promised_at",
            F.lit(cfg.origin).alias("origin"),
            F.col("client_order_ref").alias("external_id"),
            "delivery_instructions",
            "carrier_ref",
            "shipping_price",
            "lines",
        )
    )


def delivery_charges(verdicts: DataFrame, orders: DataFrame) -> DataFrame:
    """One shipping charge per confirmed order: its carrier and the first line's price."""
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY)
    return orders.join(confirmed, ORDER_KEY, "left_semi").select(*ORDER_KEY, "carrier_ref", "shipping_price")


def order_reject_summary(verdicts: DataFrame, headers: DataFrame) -> DataFrame:
    """Per reject reason: orders, lines, accounts and the span of arrival times."""
    rejected = verdicts.filter(F.col("status") == "rejected").join(headers, ORDER_KEY)
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("account").alias("accounts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def order_demand_vs_stock(verdicts: DataFrame, line_products: DataFrame, atp: DataFrame) -> DataFrame:
    """Per product: demand in confirmed orders against stock available to promise."""
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY)
    demand = (
        line_products.filter(F.col("line_status") == "ok")
        .join(confirmed, ORDER_KEY, "left_semi")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct(F.struct(*ORDER_KEY)).alias("orders"),
            F.sum("qty").cast("decimal(28,3)").alias("ordered_qty"),
        )
    )
    joined = demand.join(atp, "product_id", "left").withColumn(
        "available", F.coalesce(F.col("available"), F.lit(0).cast("decimal(28,3)"))
    )
    gap = (F.col("ordered_qty") - F.col("available")).cast("decimal(29,3)")
    return joined.select(
        "product_id", "order_lines", "orders", "ordered_qty", "available",
        F.when(gap > 0, gap).otherwise(F.lit(0).cast("decimal(29,3)")).alias("shortfall"),
    )


def _containing_postcodes(firsts: DataFrame) -> DataFrame:
    """For each postcode of a group, the earliest one of the group that contains it (``__owner``).

    Every postcode is listed under its parts of at most ``PART`` characters, so the list grows
    with its length and not with the square of it. A longer postcode is looked up by its
    first ``PART`` characters and then compared whole.
    """
    letters = firsts.withColumn("__letters", F.split("__p", "")).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("__p") + 1)).alias("__at")
    )
    windows = letters.withColumn("__window", F.array_join(F.slice("__letters", F.col("__at"), PART), "")).drop("__letters", "__at")
    found = F.struct("__first", F.col("__p").alias("__creator_p"))
    sizes = F.sequence(F.lit(0), F.length("__window"))
    parts = windows.select("__g", found.alias("__found"), "__window", F.explode(sizes).alias("__size"))
    parts = parts.select("__g", "__found", F.expr("substring(__window, 1, __size)").alias("__p"))
    short = parts.groupBy("__g", "__p").agg(F.min("__found").alias("__owner"))
    long = firsts.filter(F.length("__p") > PART).select("__g", "__p", F.substring("__p", 1, PART).alias("__head"))
    heads = windows.filter((F.length("__p") > PART) & (F.length("__window") == PART)).select(
        "__g", F.col("__window").alias("__head"), found.alias("__found")
    )
    whole = (
        long.join(heads.distinct(), ["__g", "__head"])
        .filter(F.col("__found.__creator_p").contains(F.col("__p")))
        .groupBy("__g", "__p")
        .agg(F.min("__found").alias("__owner"))
    )
    return short.unionByName(whole)


def sequential_address_creation(links: DataFrame, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """Resolve new delivery addresses order by order.

    Orders that match no stored address create one, in ``order``; a later order with the
    same contact, company, street and phone reuses the earliest created address whose
    postcode contains its own (case-blind, literal). That address is the one of the
    group's earliest postcode that contains it: had that postcode found an earlier address
    for itself, the address would contain this one too.
    """
    new = (
        links.filter(F.col("is_new"))
        .withColumn("__g", F.sha2(F.to_json(F.struct(F.lower("contact"), "company", "street", "phone")), 256))
        .withColumn("__p", F.lower(F.col("postcode")))
    )
    firsts = new.groupBy("__g", "__p").agg(
        F.min(F.struct(F.struct(*order).alias("at"), "message_id", "client_order_ref", "postcode")).alias("__first")
    )
    owners = _containing_postcodes(firsts)
    linked = new.join(owners, ["__g", "__p"]).select(
        "*",
        F.col("__owner.__creator_p").alias("__creator_p"),
        F.col("__owner.__first.message_id").alias("creator_message_id"),
        F.col("__owner.__first.client_order_ref").alias("creator_client_order_ref"),
        F.col("__owner.__first.postcode").alias("created_zip"),
    )
    created_new = linked.select(
        *ORDER_KEY,
        F.lit(None).cast("bigint").alias("address_id"),
        F.sha2(F.concat_ws("|", "__g", "__creator_p"), 256).alias("created_address_key"),
        ((F.col("message_id") == F.col("creator_message_id")) & (F.col("client_order_ref") == F.col("creator_client_order_ref"))).alias("creates_address"),
        "creator_message_id",
        "creator_client_order_ref",
        "created_zip",
    )
    existing = links.filter(~F.col("is_new")).select(
        *ORDER_KEY,
        "address_id",
        F.lit(None).cast("string").alias("created_address_key"),
        F.lit(False).alias("creates_address"),
        F.lit(None).cast("bigint").alias("creator_message_id"),
        F.lit(None).cast("string").alias("creator_client_order_ref"),
        F.lit(None).cast("string").alias("created_zip"),
    )
    return existing.unionByName(created_new)


def promise_lead_summary(promised: DataFrame, orders: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per delivery method, for confirmed orders: how promise dates were formed.

    orders counts them; backordered counts promises pushed past the start by a purchase
    date; requested counts promises set by the customer's later requested date; the
    day figures are whole calendar days from arrival to the promise.
    """
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY)
    rows = (
        promised.join(confirmed, ORDER_KEY, "left_semi")
        .join(orders.select(*ORDER_KEY, "carrier_ref"), ORDER_KEY)
        .withColumn("__days", F.datediff(F.to_date("promised_at"), F.to_date("start_at")))
    )
    return rows.groupBy("carrier_ref").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("backorder_at") > F.col("start_at")).alias("backordered"),
        F.count_if(F.col("requested_at") > F.col("computed_at")).alias("requested"),
        F.min("__days").cast("int").alias("min_days"),
        F.max("__days").cast("int").alias("max_days"),
        F.avg("__days").alias("avg_days"),
    )


def fulfilment_forecast(
    verdicts: DataFrame, line_products: DataFrame, atp: DataFrame, purchase_orders: DataFrame, promised: DataFrame
) -> DataFrame:
    """When stock, then inbound purchases cover each stocked line of confirmed orders.

    The lines of a product queue in order of arrival, and ``needed`` is the quantity up to and
    including a line. ``source`` is 'stock', 'inbound' (``ready_at`` is the earliest due date at
    which stock and purchases suffice) or 'none'. Queues and purchases are summed over range
    partitions, so many tasks share a product that most orders want.
    """
    level = "decimal(38,3)"
    confirmed = verdicts.filter(F.col("status") == "confirmed").select(*ORDER_KEY)
    lines = (
        line_products.filter(F.col("supply_class") == "stocked")
        .join(confirmed, ORDER_KEY, "left_semi")
        .select(*ORDER_KEY, "line_no", "received_at", "product_id", "qty")
    )
    queue = running_totals(lines, ["product_id"], ["received_at", "message_id", "line_no"], {"needed": "qty"})
    queue = queue.join(atp, "product_id", "left").withColumn(
        "__gap", (F.col("needed") - F.coalesce("available", F.lit(0))).cast(level)
    )
    arrivals = purchase_orders.filter(F.col("due_at").isNotNull()).groupBy("product_id", "due_at").agg(
        F.sum("product_qty").alias("arrives")
    )
    supply = running_totals(arrivals, ["product_id"], ["due_at"], {"supplied": "arrives"})
    supply = supply.withColumn("supplied", F.col("supplied").cast(level))
    ready = next_at_or_after(
        queue.filter(F.col("__gap") > 0), supply, "product_id", "__gap", "supplied", "ready_at", value="due_at"
    )
    source = F.when(F.col("__gap") <= 0, "stock").when(F.col("ready_at").isNotNull(), "inbound").otherwise("none")
    return (
        queue.join(ready, ["product_id", "__gap"], "left")
        .join(promised.select(*ORDER_KEY, "promised_at"), ORDER_KEY, "left")
        .withColumn("source", source)
        .select(
            "message_id",
            F.col("line_no").cast("int").alias("line_no"),
            "client_order_ref",
            "product_id",
            "qty",
            F.col("needed").cast("decimal(28,3)").alias("needed"),
            "source",
            "ready_at",
            "promised_at",
            F.coalesce((F.col("source") == "none") | (F.col("ready_at") > F.col("promised_at")), F.lit(False)).alias("late"),
        )
    )
