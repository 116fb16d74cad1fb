WITH {variant_match},
uk AS (
  SELECT s.product_id, CAST(trunc(SUM(s.potential_qty)) AS BIGINT) AS uk_qty
  FROM stock_levels s JOIN products p ON p.product_id = s.product_id
  WHERE p.channel_published AND s.warehouse_id IN (1, 8, 10, 20) AND s.potential_qty IS NOT NULL
  GROUP BY s.product_id
),
chan AS (
  SELECT DISTINCT a.product_id, a.name FROM aliases a
  WHERE a.name IS NOT NULL AND a.partner_id IN (SELECT partner_id FROM partners WHERE ref = 'CHANNEL')
),
skus AS (
  SELECT p.product_id, c.name AS channel_sku FROM products p JOIN chan c ON c.product_id = p.product_id
  UNION ALL
  SELECT p.product_id, p.default_code FROM products p WHERE p.product_id NOT IN (SELECT product_id FROM chan)
)
SELECT u.product_id, k.channel_sku, u.uk_qty,
       CASE WHEN m.status = 'matched' THEN m.available END AS current,
       CASE WHEN m.status = 'matched' THEN u.uk_qty - m.available END AS delta,
       COALESCE(m.status, 'not_asked') AS status
FROM uk u JOIN skus k ON k.product_id = u.product_id LEFT JOIN variant_match m ON m.sku = k.channel_sku
