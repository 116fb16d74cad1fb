lines AS (
  SELECT pl.*, p.default_code AS sku FROM price_lines pl JOIN products p ON p.product_id = pl.product_id
  WHERE p.default_code IS NOT NULL
),
list_stats AS (
  SELECT l.pricelist_id, COUNT(*) AS lines, COUNT(DISTINCT l.sku) AS skus,
         COUNT(*) FILTER (WHERE l.fixed_price IS NULL) AS null_prices,
         COUNT(*) FILTER (WHERE c.carrier_id IS NULL OR COALESCE(c.ref, '') = '') AS bad_carriers
  FROM lines l LEFT JOIN carriers c ON c.carrier_id = l.carrier_id GROUP BY l.pricelist_id
),
list_verdicts AS (
  SELECT pl.pricelist_id, COALESCE(s.lines, 0) AS lines, COALESCE(s.skus, 0) AS skus,
         CASE WHEN s.null_prices > 0 THEN 'null_price' WHEN COALESCE(s.lines, 0) = 0 THEN 'no_lines'
              WHEN s.bad_carriers > 0 THEN 'carrier_without_ref' END AS reason
  FROM pricelists pl LEFT JOIN list_stats s ON s.pricelist_id = pl.pricelist_id
),
matrix AS (
  SELECT l.pricelist_id, l.sku, c.ref AS carrier_ref, arg_min(l.fixed_price, l.line_id) AS price, MIN(l.line_id) AS line_id
  FROM lines l JOIN carriers c ON c.carrier_id = l.carrier_id
  WHERE l.pricelist_id IN (SELECT pricelist_id FROM list_verdicts WHERE reason IS NULL)
  GROUP BY l.pricelist_id, l.sku, c.ref
),
chunks AS (
  SELECT pricelist_id, sku,
         CAST(FLOOR((ROW_NUMBER() OVER (PARTITION BY pricelist_id ORDER BY sku) - 1) / 400) AS INTEGER) AS chunk_no
  FROM (SELECT DISTINCT pricelist_id, sku FROM matrix)
)
