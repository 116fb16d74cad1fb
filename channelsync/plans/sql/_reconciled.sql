{feed_lines}, {variant_match},
last_lines AS (
  SELECT f.* FROM feed_lines f
  WHERE f.line_no = (SELECT MAX(g.line_no) FROM feed_lines g
                     WHERE g.message_id = f.message_id AND g.region = f.region AND g.default_code = f.default_code)
),
web_list AS (
  SELECT p.pricelist_id FROM partners p
  WHERE p.partner_id = (SELECT MIN(partner_id) FROM partners WHERE ref = 'WEB-UK')
),
sellable AS (
  SELECT DISTINCT p.default_code FROM price_lines pl JOIN products p ON p.product_id = pl.product_id
  WHERE pl.pricelist_id IN (SELECT pricelist_id FROM web_list)
    AND p.default_code IS NOT NULL AND p.default_code NOT IN ('', 'NULL') AND p.template_type = 'product'
    AND p.active AND p.template_active
),
judged AS (
  SELECT l.message_id, l.route, l.line_no, l.default_code AS sku, l.qty AS feed_qty, l.colour,
         CASE WHEN l.qty IS NULL THEN 'bad_quantity' WHEN COALESCE(m.status, 'not_asked') <> 'matched' THEN COALESCE(m.status, 'not_asked') END AS error,
         m.available, m.variant_id, m.inventory_item_id, m.inventory_item_gid, m.item_gid_b64
  FROM last_lines l LEFT JOIN variant_match m ON m.sku = l.default_code
  WHERE l.route = 'stock_feed_full' OR l.default_code IN (SELECT default_code FROM sellable)
),
statused AS (
  SELECT *,
         CASE WHEN error IS NOT NULL THEN 'FAILED'
              WHEN route = 'stock_feed_changed' AND feed_qty = available THEN 'No Change'
              ELSE 'Pending Update' END AS status
  FROM judged
),
targeted AS (
  SELECT *,
         CASE WHEN route = 'stock_feed_full' THEN NULL
              WHEN status = 'Pending Update' AND colour = 'Unlimited' THEN CAST(0 AS BIGINT) ELSE feed_qty END AS target_qty
  FROM statused
),
reconciled AS (
  SELECT message_id, route, line_no, sku, feed_qty, target_qty,
         CASE WHEN status <> 'FAILED' THEN available END AS current_stock,
         CASE WHEN status = 'Pending Update' THEN COALESCE(target_qty, feed_qty) - available END AS delta,
         CASE WHEN status <> 'FAILED' THEN variant_id END AS variant_id,
         CASE WHEN status <> 'FAILED' THEN inventory_item_id END AS inventory_item_id,
         CASE WHEN status <> 'FAILED' THEN inventory_item_gid END AS inventory_item_gid,
         CASE WHEN status <> 'FAILED' THEN item_gid_b64 END AS item_gid_b64,
         status, error,
         CASE WHEN status = 'Pending Update'
              THEN CAST(FLOOR((ROW_NUMBER() OVER (PARTITION BY message_id, status = 'Pending Update' ORDER BY line_no) - 1) / 100) AS INTEGER) END AS batch_no
  FROM targeted
)
