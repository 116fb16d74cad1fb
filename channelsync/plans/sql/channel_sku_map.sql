WITH chan AS (
  SELECT DISTINCT a.product_id, a.name
  FROM aliases a
  WHERE a.name IS NOT NULL AND EXISTS (SELECT 1 FROM partners p WHERE p.partner_id = a.partner_id AND p.ref = 'CHANNEL')
)
SELECT p.product_id, c.name AS channel_sku, TRUE AS from_alias FROM products p JOIN chan c ON c.product_id = p.product_id
UNION ALL
SELECT p.product_id, p.default_code, FALSE FROM products p
WHERE NOT EXISTS (SELECT 1 FROM chan c WHERE c.product_id = p.product_id)
