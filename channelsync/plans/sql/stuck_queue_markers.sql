WITH {regions},
stocked AS (
  SELECT DISTINCT s.product_id, r.region FROM stock_levels s JOIN regions r ON r.warehouse_id = s.warehouse_id
  WHERE s.potential_qty IS NOT NULL
),
tagged AS (
  SELECT c.change_id, c.product_id, c.warehouse_id,
    CASE
      WHEN r.region IS NULL THEN 'unmapped_warehouse'
      WHEN r.region <> 'UK' THEN 'feed_disabled'
      WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) THEN 'unknown_product'
      WHEN NOT (SELECT p.channel_published FROM products p WHERE p.product_id = c.product_id) THEN 'unpublished'
      WHEN NOT EXISTS (SELECT 1 FROM stocked s WHERE s.product_id = c.product_id AND s.region = r.region) THEN 'no_stock'
    END AS reason
  FROM stock_changes c LEFT JOIN regions r ON r.warehouse_id = c.warehouse_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL
