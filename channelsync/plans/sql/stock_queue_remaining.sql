WITH {feed_rows},
sent AS (
  SELECT product_id, region FROM feed_rows WHERE region = 'UK'
  ORDER BY date_added ASC NULLS LAST, product_id, region, default_code
  LIMIT 1000
)
SELECT c.change_id, c.product_id, c.warehouse_id, c.date_added
FROM stock_changes c
WHERE NOT EXISTS (
  SELECT 1 FROM sent s JOIN regions r ON r.region = s.region
  WHERE s.product_id = c.product_id AND r.warehouse_id = c.warehouse_id
)
