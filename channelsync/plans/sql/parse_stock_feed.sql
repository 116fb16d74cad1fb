WITH {feed_lines}
SELECT message_id, route, line_no, product_id, qty_text, qty, qty IS NOT NULL AS valid, default_code, region, date_added, colour
FROM feed_lines
