WITH {regions}
SELECT c.product_id, r.region, c.date_added, COUNT(*) AS markers, COUNT(DISTINCT c.warehouse_id) AS warehouses
FROM stock_changes c JOIN regions r ON r.warehouse_id = c.warehouse_id
GROUP BY c.product_id, r.region, c.date_added
