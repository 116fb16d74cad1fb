WITH {reconciled}
SELECT message_id, route, line_no, sku, feed_qty, target_qty, current_stock, delta, status, error, batch_no
FROM reconciled
