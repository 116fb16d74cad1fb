"""Business parameters of the sync jobs.

Every constant the jobs depend on lives here, as a frozen dataclass with defaults, so a
caller can override any of them without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Warehouses of each sales region, as mapped by the stock feed.
DEFAULT_REGIONS: dict[str, tuple[int, ...]] = {
    "UK": (1, 8, 10, 20),
    "IRE": (19,),
    "GER": (21,),
}

# Enabled feeds and the regions each covers; only the UK feed is switched on.
DEFAULT_FEEDS: dict[str, tuple[str, ...]] = {"UK": ("UK",)}

# Delivery rules in priority order: (substring of the shipping title, carrier ref, lead days).
# The first rule whose text occurs in the title wins; matching is case-sensitive.
DEFAULT_DELIVERY_RULES: tuple[tuple[str, str, int], ...] = (
    ("Next ", "next_day", 1),
    ("Delivery & Installation", "installation", 11),
    ("Economy", "five_seven", 7),
    ("Highlands and Islands", "five_seven", 7),
)

DEFAULT_CLOCK = dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class StockFeedConfig:
    """Parameters of the stock feed and its queue acknowledgement."""

    regions: dict[str, tuple[int, ...]] = field(default_factory=lambda: dict(DEFAULT_REGIONS))
    feeds: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_FEEDS))
    channel_ref: str = "CHANNEL"
    k: int = 1000
    # Inbound route that carries each feed's message to the changed-only reconcile.
    feed_routes: dict[str, str] = field(default_factory=lambda: {"UK": "stock_feed_changed"})

    def warehouse_rows(self) -> list[tuple[int, str]]:
        return [(w, r) for r, ws in self.regions.items() for w in ws]

    def feed_rows(self) -> list[tuple[str, str]]:
        return [(f, r) for f, rs in self.feeds.items() for r in rs]


@dataclass(frozen=True)
class ReconcileConfig:
    """Parameters of the two reconcile policies."""

    account_ref: str = "WEB-UK"
    location: str = "gid://shop/Location/7001"
    batch_size: int = 100
    unlimited_colour: str = "Unlimited"
    # Outbound routes of the audit logs, per feed route.
    log_routes: dict[str, str] = field(
        default_factory=lambda: {"stock_feed_changed": "stock_log_detailed", "stock_feed_full": "stock_log_compact"}
    )


@dataclass(frozen=True)
class OrderConfig:
    """Parameters of the order import."""

    special_brand: str = "Atlas Oakworks"
    special_route_id: int = 3
    special_lead_manufactured: int = 10
    special_lead_other: int = 5
    atp_warehouses: tuple[int, ...] = (1, 18, 20)
    cutoff: dt.time = dt.time(16, 30, 0)
    delivery_rules: tuple[tuple[str, str, int], ...] = DEFAULT_DELIVERY_RULES
    origin: str = "Channel Order"


@dataclass(frozen=True)
class PaymentConfig:
    """Constants written on every imported payment."""

    payment_type: str = "inbound"
    is_internal_transfer: bool = False
    destination_account_id: int = 91
    allocation_state: str = "allocated"


@dataclass(frozen=True)
class PriceConfig:
    """Parameters of price publication."""

    chunk_size: int = 400
    key_prefix: str = "erp_pricing_"
    namespace: str = "custom"
    doc_type: str = "json"
    clock: dt.datetime = DEFAULT_CLOCK
    channel_list: int | None = None


# Message routes of the integration layer.
ROUTE_ORDERS = "order_import"
ROUTE_PAYMENTS = "payment_import"
ROUTE_FEED_CHANGED = "stock_feed_changed"
ROUTE_FEED_FULL = "stock_feed_full"
ROUTE_PRICE_REQUEST = "price_request"
