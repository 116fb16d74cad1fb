SELECT pl.pricelist_id, p.default_code AS sku, COUNT(DISTINCT p.product_id) AS products
FROM price_lines pl JOIN products p ON p.product_id = pl.product_id
WHERE p.default_code IS NOT NULL AND p.default_code NOT IN ('', 'NULL') AND p.template_type = 'product'
  AND p.active AND p.template_active
GROUP BY pl.pricelist_id, p.default_code
