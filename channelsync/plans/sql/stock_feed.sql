WITH {feed_rows}
SELECT 'UK' AS feed, product_id, potential_qty, default_code, region, date_added, colour
FROM feed_rows WHERE region = 'UK'
ORDER BY date_added ASC NULLS LAST, product_id, region, default_code
LIMIT 1000
