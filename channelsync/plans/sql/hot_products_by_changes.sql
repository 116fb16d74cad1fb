WITH {regions},
counts AS (
  SELECT r.region, c.product_id, COUNT(*) AS markers
  FROM stock_changes c JOIN regions r ON r.warehouse_id = c.warehouse_id
  GROUP BY r.region, c.product_id
),
ranked AS (
  SELECT region, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY markers DESC, product_id) AS INTEGER) AS rank,
         product_id, markers
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
