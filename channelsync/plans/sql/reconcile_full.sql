WITH {reconciled}
SELECT message_id, line_no, sku, feed_qty, current_stock, delta, variant_id, inventory_item_id, status, error, batch_no
FROM reconciled WHERE route = 'stock_feed_full'
