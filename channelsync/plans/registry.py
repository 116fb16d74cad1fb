"""Name -> query function of every named query in the library."""

from __future__ import annotations

from channelsync.plans import accounts, catalogue, orders, payments, queue, reconcile, resend, stock
from channelsync.streaming import jobs as streams

QUERIES = {
    # stock feed and change queue
    "pending_region_changes": stock.pending_region_changes,
    "channel_sku_map": stock.channel_sku_map,
    "regional_stock": stock.regional_stock,
    "stock_feed": stock.stock_feed,
    "stock_queue_remaining": stock.stock_queue_remaining,
    "stock_feed_bodies": stock.stock_feed_bodies,
    "queue_drain_schedule": stock.queue_drain_schedule,
    "queue_backlog": queue.queue_backlog,
    "stuck_queue_markers": queue.stuck_queue_markers,
    "hot_products_by_changes": queue.hot_products_by_changes,
    "approx_daily_changed_products": queue.approx_daily_changed_products,
    "queue_wait_quantiles": queue.queue_wait_quantiles,
    "edi_message_inventory": queue.edi_message_inventory,
    # orders
    "parse_order_lines": orders.parse_order_lines,
    "csv_quarantine": orders.csv_quarantine,
    "order_headers": orders.order_headers,
    "order_line_products": orders.order_line_products,
    "available_to_promise": orders.available_to_promise,
    "order_line_shortages": orders.order_line_shortages,
    "backorder_notes": orders.backorder_notes,
    "order_delivery_class": orders.order_delivery_class,
    "order_verdicts": orders.order_verdicts,
    "promised_dates": orders.promised_dates,
    "delivery_address_links": orders.delivery_address_links,
    "import_orders": orders.import_orders,
    "delivery_charges": orders.delivery_charges,
    "order_reject_summary": orders.order_reject_summary,
    "order_demand_vs_stock": orders.order_demand_vs_stock,
    "sequential_address_creation": orders.sequential_address_creation,
    "promise_lead_summary": orders.promise_lead_summary,
    "order_fulfilment_forecast": orders.order_fulfilment_forecast,
    "import_new_orders": orders.import_new_orders,
    # payments
    "parse_payment_lines": payments.parse_payment_lines,
    "import_payments": payments.import_payments,
    "skipped_payments": payments.skipped_payments,
    "order_payment_match": payments.order_payment_match,
    "account_statements": accounts.account_statements,
    "order_price_check": accounts.order_price_check,
    # catalogue and channel lookups
    "sku_quality_report": catalogue.sku_quality_report,
    "alias_conflicts": catalogue.alias_conflicts,
    "catalogue_orphans": catalogue.catalogue_orphans,
    "duplicate_channel_skus": catalogue.duplicate_channel_skus,
    "full_catalogue_drift": catalogue.full_catalogue_drift,
    "flatten_variant_responses": catalogue.flatten_variant_responses,
    "sku_variant_match": catalogue.sku_variant_match,
    # reconcile
    "parse_stock_feed": reconcile.parse_stock_feed,
    "reconcile_changed": reconcile.reconcile_changed,
    "reconcile_full": reconcile.reconcile_full,
    "adjustment_batches": reconcile.adjustment_batches,
    "audit_log_detailed": reconcile.audit_log_detailed,
    "audit_log_compact": reconcile.audit_log_compact,
    "stock_drift_summary": reconcile.stock_drift_summary,
    "message_outbox": reconcile.message_outbox,
    "resend_failed_writes": resend.resend_failed_writes,
    # streams
    "stream_reconcile": streams.stream_reconcile,
    "stream_orders": streams.stream_orders,
    "stream_payments": streams.stream_payments,
    "stream_publish_prices": streams.stream_publish_prices,
    "stream_stock_feed": streams.stream_stock_feed,
    "stream_write_outcomes": streams.stream_write_outcomes,
}
