WITH chan AS (
  SELECT a.* FROM aliases a WHERE a.partner_id IN (SELECT partner_id FROM partners WHERE ref = 'CHANNEL')
)
SELECT product_id, 'several_aliases' AS issue, COUNT(*) AS alias_rows
FROM chan WHERE name IS NOT NULL GROUP BY product_id HAVING COUNT(DISTINCT name) > 1
UNION ALL
SELECT product_id, 'stored_twice', SUM(n) FROM (
  SELECT product_id, partner_id, name, COUNT(*) AS n FROM chan GROUP BY product_id, partner_id, name HAVING COUNT(*) > 1
) GROUP BY product_id
UNION ALL
SELECT product_id, 'null_name', COUNT(*) FROM chan WHERE name IS NULL GROUP BY product_id
UNION ALL
SELECT c.product_id, 'alias_is_other_sku', COUNT(DISTINCT c.alias_id)
FROM chan c WHERE EXISTS (SELECT 1 FROM products p WHERE p.default_code = c.name AND p.product_id <> c.product_id)
GROUP BY c.product_id
