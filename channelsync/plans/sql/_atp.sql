atp AS (
  SELECT product_id, CAST(SUM(GREATEST(COALESCE(potential_qty, 0), 0)) AS DECIMAL(28,3)) AS available
  FROM stock_levels WHERE warehouse_id IN (1, 18, 20) GROUP BY product_id
)
