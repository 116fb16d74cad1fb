"""Message outbox: bodies wrapped in envelopes with route, direction, type and sequence id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.config import StockFeedConfig
from channelsync.functions.ordered import positions_within
from channelsync.session import create_file, names_in

MESSAGE_TYPE = "STOCK"


def reserve_ids(spark: SparkSession, ledger: str, count: int, after: int) -> int:
    """Reserve ``count`` message ids in a row, above ``after`` and all that were reserved before; returns the first.

    A reservation is an empty file in the folder ``ledger`` with the range in its name. Of two jobs that
    reserve overlapping ranges at once, at least the later one sees the other's file and tries again
    further up. Ranges given up so are never used.
    """
    while True:
        taken = [name.split("_") for name in names_in(spark, ledger)]
        first = max([after, *(int(last) for _, last, _ in taken)]) + 1
        mine = f"{first}_{first + count - 1}_{uuid.uuid4().hex}"
        create_file(spark, f"{ledger}/{mine}")
        others = [name.split("_") for name in names_in(spark, ledger) if name != mine]
        if all(int(low) >= first + count or int(high) < first for low, high, _ in others):
            return first


def message_outbox(bodies: DataFrame, ledger: str, last_id: int) -> DataFrame:
    """Envelopes for rows of (route, direction, external_id, body), which route and external id tell apart.

    Sequence ids are reserved in ``ledger`` above ``last_id`` and given in (route, external_id) order.
    Only these keys are sorted and numbered, not the bodies.
    """
    keys = positions_within(bodies.select("route", "external_id"), [], ["route", "external_id"], "__pos")
    first = reserve_ids(bodies.sparkSession, ledger, max(keys.count(), 1), last_id)
    return bodies.join(keys, ["route", "external_id"]).select(
        (F.lit(first) + F.col("__pos")).cast("bigint").alias("message_id"),
        "route",
        "direction",
        F.lit(MESSAGE_TYPE).alias("type"),
        "external_id",
        "body",
    )


def feed_envelopes(bodies: DataFrame, cfg: StockFeedConfig, ledger: str, last_id: int) -> DataFrame:
    """Inbound envelopes of the feed messages, routed by feed name."""
    missing = sorted(set(cfg.feeds) - set(cfg.feed_routes))
    if missing:
        raise ValueError(f"no route configured for feeds {missing}")
    spark = bodies.sparkSession
    routes = F.broadcast(spark.createDataFrame(list(cfg.feed_routes.items()), "feed string, route string"))
    rows = bodies.join(routes, "feed").select(
        "route", F.lit("in").alias("direction"), F.col("feed").alias("external_id"), "body"
    )
    return message_outbox(rows, ledger, last_id)


def log_envelopes(logs: DataFrame, log_routes: dict[str, str], ledger: str, last_id: int) -> DataFrame:
    """Outbound envelopes of audit logs; rows of (message_id, route, body) per feed message."""
    spark = logs.sparkSession
    routes = F.broadcast(spark.createDataFrame(list(log_routes.items()), "route string, log_route string"))
    rows = logs.join(routes, "route").select(
        F.col("log_route").alias("route"),
        F.lit("out").alias("direction"),
        F.col("message_id").cast("string").alias("external_id"),
        "body",
    )
    return message_outbox(rows, ledger, last_id)
