{order_headers},
first_product AS (
  SELECT default_code, MIN(product_id) AS product_id FROM products WHERE default_code IS NOT NULL GROUP BY default_code
),
line_products AS (
  SELECT l.message_id, l.line_no, l.client_order_ref, l.received_at, l.sku, p.product_id,
         CASE WHEN p.product_id IS NULL THEN NULL WHEN p.brand = 'Atlas Oakworks' THEN 3 ELSE p.sale_route_id END AS route_id,
         p.brand, p.availability_classification AS supply_class, l.qty, l.price,
         CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN l.qty IS NULL THEN 'bad_quantity' ELSE 'ok' END AS line_status
  FROM order_lines l
  LEFT JOIN first_product fp ON fp.default_code = l.sku
  LEFT JOIN products p ON p.product_id = fp.product_id
)
