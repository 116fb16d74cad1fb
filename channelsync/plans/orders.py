"""Order import job and its named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelsync.config import ROUTE_ORDERS, OrderConfig
from channelsync.functions.ordered import positions_within
from channelsync.operators import orders as ops
from channelsync.plans.outputs import (
    commit_run, committed_rows, committed_runs, new_run_id, processed_messages, read_latest, write_run,
)
from channelsync.session import materialize, new_work_dir
from channelsync.sources import messages as msg
from channelsync.sources.tables import Tables

ORDER_KEY = ops.ORDER_KEY
BUCKETS = 256
ACCEPTED, ACCEPTED_ORDER = "accepted", "message_id long, client_order_ref string, partner_id long, bucket int"


class OrderImport:
    """The stages of one order import over a set of messages, built lazily."""

    def __init__(
        self,
        t: Tables,
        cfg: OrderConfig = OrderConfig(),
        messages: DataFrame | None = None,
        accepted: DataFrame | None = None,
        created: DataFrame | None = None,
    ):
        self.t = t
        self.cfg = cfg
        self.messages = messages if messages is not None else t.edi_messages
        self.accepted = accepted
        self.created = created

    @cached_property
    def lines(self) -> DataFrame:
        return msg.parse_order_lines(self.messages)

    @cached_property
    def headers(self) -> DataFrame:
        return ops.orders_to_check(self.line_products, self.cfg)

    @cached_property
    def line_products(self) -> DataFrame:
        return ops.order_line_products(self.lines, self.t.products, self.cfg)

    @cached_property
    def atp(self) -> DataFrame:
        return ops.available_to_promise(self.t.stock_levels, self.cfg.atp_warehouses)

    @cached_property
    def shortages(self) -> DataFrame:
        return ops.order_line_shortages(self.line_products, self.atp, self.t.purchase_orders)

    @cached_property
    def verdicts(self) -> DataFrame:
        return ops.order_verdicts(self.headers, self.t.partners, self.accepted)

    @cached_property
    def promised(self) -> DataFrame:
        return ops.promised_dates(self.headers, self.shortages, self.cfg)

    @cached_property
    def links(self) -> DataFrame:
        known = self.t.partners
        if self.created is not None:
            known = ops.with_created_addresses(known, self.created)
        return ops.delivery_address_links(self.verdicts, self.headers, known)

    @cached_property
    def notes(self) -> DataFrame:
        return ops.backorder_notes(self.shortages, self.verdicts)

    @cached_property
    def orders(self) -> DataFrame:
        return ops.assemble_orders(
            self.verdicts, self.headers, self.line_products, self.promised, self.links, self.cfg
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return self.verdicts.filter(F.col("status") == "rejected").select(*ORDER_KEY, "partner_id", "reason")

    @cached_property
    def charges(self) -> DataFrame:
        return ops.delivery_charges(self.verdicts, self.headers)

    def materialize(self, work_dir: str, *stages: str) -> OrderImport:
        """Write the named stages once, so that messages aren't read again for each use of them."""
        for stage in stages or ("line_products", "headers", "verdicts"):
            setattr(self, stage, materialize(getattr(self, stage), f"{work_dir}/{stage}"))
        return self

    def place_addresses(self, addresses_path: str, run_id: int, work_dir: str) -> None:
        """Write the delivery addresses that this import creates, and link its orders to them.

        Orders create addresses one after another, so a later one may use the address of an
        earlier one. New ids follow the highest partner or address id, in order of creation.
        """
        self.materialize(work_dir, "links")
        used = materialize(ops.sequential_address_creation(self.links), f"{work_dir}/address_use")
        floor = self.t.partners.agg(F.max("partner_id")).first()[0] or 0
        if self.created is not None:
            floor = max(floor, self.created.agg(F.max("address_id")).first()[0] or 0)
        creators = used.filter("creates_address").select(*ORDER_KEY, "created_address_key")
        new = self.links.select(*ORDER_KEY, "received_at", "first_line_no", *ops.ADDRESS_FIELDS).join(creators, ORDER_KEY)
        numbered = positions_within(new, [], list(ops.ARRIVAL), "__pos")
        numbered = numbered.withColumn("address_id", (F.lit(floor) + 1 + F.col("__pos")).cast("bigint")).drop("__pos")
        written = write_run(numbered, addresses_path, run_id)
        ids = written.select("created_address_key", F.col("address_id").alias("__new_id"))
        self.links = used.join(ids, "created_address_key", "left").select(
            *ORDER_KEY, F.coalesce("address_id", "__new_id").alias("address_id")
        )


def write_import(
    t: Tables, out_dir: str, messages: DataFrame | None = None, run_id: int | None = None, cfg: OrderConfig = OrderConfig()
) -> dict[str, str]:
    """Import order messages beside what earlier runs stored in the same folder.

    An order that another message's stored order has the key of is a duplicate, and orders
    match the addresses that earlier runs created as they match those of partners. Writes orders, rejects, new
    addresses, notes, charges and quarantined records as run logs keyed by message (see
    ``outputs``), so importing a message again replaces its rows instead of doubling them, and an
    interrupted import can be repeated.
    """
    spark = t.spark
    run_id = new_run_id() if run_id is None else run_id
    paths = {name: f"{out_dir}/{name}" for name in ("orders", "rejects", "addresses", "notes", "charges", "quarantine")}
    messages = (t.edi_messages if messages is None else messages).filter(F.col("route") == ROUTE_ORDERS)
    if run_id in committed_runs(spark, out_dir):
        return paths
    created = created_addresses(t, out_dir) if committed_runs(spark, out_dir) else None
    stages = f"{out_dir}/_stages/run_id={run_id}"
    imp = OrderImport(t, cfg, messages, created=created).materialize(stages, "line_products", "headers")
    imp.accepted = accepted_orders(spark, out_dir, imp.headers).join(messages.select("message_id"), "message_id", "left_anti")
    imp.materialize(stages, "verdicts")
    imp.place_addresses(paths["addresses"], run_id, stages)
    outputs = {
        "orders": imp.orders,
        "rejects": imp.rejects,
        "notes": imp.notes,
        "charges": imp.charges,
        "quarantine": msg.csv_quarantine(messages),
    }
    for name, df in outputs.items():
        write_run(df, paths[name], run_id)
    keys = spark.read.schema(imp.orders.schema).parquet(f'{paths["orders"]}/run_id={run_id}').select(*ORDER_KEY, "partner_id", key_bucket())
    write_run(keys.repartition("bucket"), f"{out_dir}/{ACCEPTED}", run_id, "bucket")
    commit_run(spark, out_dir, run_id, messages)
    return paths


def key_bucket() -> Column:
    """The folder that holds the key of an order with this ``client_order_ref``."""
    return F.pmod(F.xxhash64("client_order_ref"), F.lit(BUCKETS)).cast("int").alias("bucket")


def accepted_orders(spark: SparkSession, out_dir: str, headers: DataFrame) -> DataFrame:
    """Keys of the stored orders that those of ``headers`` may repeat: only buckets with a key of theirs are read."""
    buckets = [r[0] for r in headers.select(key_bucket()).distinct().collect()]  # at most BUCKETS numbers
    return read_latest(spark, f"{out_dir}/{ACCEPTED}", StructType.fromDDL(ACCEPTED_ORDER)).filter(F.col("bucket").isin(buckets))


def created_addresses(t: Tables, out_dir: str) -> DataFrame:
    """The delivery addresses that finished imports created, with their ``run_id``."""
    rows = committed_runs(t.spark, out_dir)
    schema = t.spark.read.parquet(f"{out_dir}/addresses/run_id={rows[0]}").schema
    return committed_rows(t.spark, out_dir, "addresses", schema)


def stored_order_schema(t: Tables) -> StructType:
    return OrderImport(t).orders.schema


def write_new_messages(t: Tables, out_dir: str, messages: DataFrame) -> dict[str, str]:
    """Import those of ``messages`` that no finished run has imported into the folder yet.

    What earlier runs stored stays as it is, so running this again with the same messages
    changes nothing.
    """
    done = processed_messages(t.spark, out_dir)
    return write_import(t, out_dir, messages.join(done, "message_id", "left_anti"))


def stored_outcomes(t: Tables, out_dir: str, messages: DataFrame) -> DataFrame:
    """What the imports stored for the orders of ``messages``: their verdict, date and address.

    ``address_from`` is 'partners', 'this_run' (an order of ``messages`` created the address)
    or 'earlier_run'.
    """
    spark, keys = t.spark, messages.select("message_id").distinct()
    orders = read_latest(spark, f"{out_dir}/orders", stored_order_schema(t)).join(keys, "message_id", "left_semi")
    rejects = read_latest(spark, f"{out_dir}/rejects", OrderImport(t).rejects.schema).join(keys, "message_id", "left_semi")
    created = created_addresses(t, out_dir).select("message_id", F.col("address_id").alias("shipping_address_id"))
    created = created.join(keys.withColumn("__new", F.lit("this_run")), "message_id", "left").select(
        "shipping_address_id", F.coalesce("__new", F.lit("earlier_run")).alias("__from")
    )
    confirmed = orders.join(created, "shipping_address_id", "left").select(
        *ORDER_KEY, "partner_id", F.lit("confirmed").alias("status"), F.lit(None).cast("string").alias("reason"),
        "promised_at", F.coalesce("__from", F.lit("partners")).alias("address_from"),
    )
    return confirmed.unionByName(rejects.withColumn("status", F.lit("rejected")), allowMissingColumns=True)


# Named queries -------------------------------------------------------------------------


def _imp(spark: SparkSession, tables_dir: str) -> OrderImport:
    return OrderImport(Tables(spark, tables_dir))


def _stored(spark: SparkSession, tables_dir: str, *stages: str) -> OrderImport:
    """An import whose named stages are written first, as the query uses them more than once."""
    return _imp(spark, tables_dir).materialize(new_work_dir(spark, "orders"), *stages)


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imp(spark, tables_dir).lines


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.csv_quarantine(Tables(spark, tables_dir).edi_messages)


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = ops.order_headers(_imp(spark, tables_dir).lines)
    return headers.drop("value_sum", "street2", "city", "state", "country", "mobile", "email")


def order_line_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imp(spark, tables_dir).line_products.select(
        "message_id", "line_no", "client_order_ref", "sku", "product_id", "route_id", "brand", "supply_class", "line_status"
    )


def available_to_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imp(spark, tables_dir).atp


def order_line_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "line_products").shortages.drop("received_at")


def backorder_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "line_products", "headers").notes


def order_delivery_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imp(spark, tables_dir).headers.select(*ORDER_KEY, "carrier_ref", "lead_days")


def order_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "headers").verdicts


def promised_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "line_products").promised


def delivery_address_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery addresses that orders need and return the orders' links."""
    work = new_work_dir(spark, "address_links")
    imp = _imp(spark, tables_dir).materialize(work, "headers", "links")
    ops.new_delivery_addresses(imp.links).write.parquet(f"{work}/addresses")
    return imp.links.select(*ORDER_KEY, "address_id", "is_new")


def delivery_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "headers").charges


def order_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    imp = _stored(spark, tables_dir, "headers")
    return ops.order_reject_summary(imp.verdicts, imp.headers)


def order_demand_vs_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    imp = _stored(spark, tables_dir, "line_products", "headers")
    return ops.order_demand_vs_stock(imp.verdicts, imp.line_products, imp.atp)


def order_fulfilment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When stock and purchases cover each stocked line of confirmed orders, first come first served."""
    imp = _stored(spark, tables_dir)
    return ops.fulfilment_forecast(imp.verdicts, imp.line_products, imp.atp, imp.t.purchase_orders, imp.promised)


def import_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the import job and return the orders it wrote."""
    t = Tables(spark, tables_dir)
    paths = write_import(t, new_work_dir(spark, "import_orders"))
    return read_latest(spark, paths["orders"], stored_order_schema(t)).select(
        *ORDER_KEY, "partner_id", "shipping_address_id", "promised_at", "origin", "external_id",
        "delivery_instructions", "carrier_ref", "shipping_price", "lines",
    )


def import_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the newly received messages beside the imported older ones; their orders' outcomes."""
    t, store = Tables(spark, tables_dir), new_work_dir(spark, "import_new_orders")
    write_import(t, store)
    new = t.new_messages.filter(F.col("route") == ROUTE_ORDERS).join(t.edi_messages, "message_id", "left_anti")
    write_new_messages(t, store, new)
    return stored_outcomes(t, store, new)


def sequential_address_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address that each confirmed order uses or creates, order by order."""
    return ops.sequential_address_creation(_stored(spark, tables_dir, "headers", "links").links)


def promise_lead_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    imp = _stored(spark, tables_dir, "line_products", "headers")
    return ops.promise_lead_summary(imp.promised, imp.headers, imp.verdicts)
