{regions},
pending AS (
  SELECT DISTINCT c.product_id, r.region, c.date_added
  FROM stock_changes c JOIN regions r ON r.warehouse_id = c.warehouse_id
),
chan AS (
  SELECT DISTINCT a.product_id, a.name
  FROM aliases a
  WHERE a.name IS NOT NULL AND a.partner_id IN (SELECT partner_id FROM partners WHERE ref = 'CHANNEL')
),
skus AS (
  SELECT p.product_id, c.name AS sku FROM products p JOIN chan c ON c.product_id = p.product_id
  UNION ALL
  SELECT p.product_id, p.default_code FROM products p WHERE p.product_id NOT IN (SELECT product_id FROM chan)
),
feed_rows AS (
  SELECT pe.product_id, sk.sku AS default_code, pe.region, pe.date_added, p.colour,
         SUM(s.potential_qty) AS potential_qty
  FROM pending pe
  JOIN regions wr ON wr.region = pe.region
  JOIN stock_levels s ON s.product_id = pe.product_id AND s.warehouse_id = wr.warehouse_id
  JOIN products p ON p.product_id = pe.product_id
  JOIN skus sk ON sk.product_id = pe.product_id
  WHERE s.potential_qty IS NOT NULL AND p.channel_published
  GROUP BY pe.product_id, sk.sku, pe.region, pe.date_added, p.colour
)
