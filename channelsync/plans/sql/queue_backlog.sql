WITH {regions}
SELECT r.region, COUNT(*) AS markers, COUNT(DISTINCT c.product_id) AS products,
       (SELECT COUNT(*) FROM (SELECT DISTINCT c2.product_id, c2.date_added
                              FROM stock_changes c2 LEFT JOIN regions r2 ON r2.warehouse_id = c2.warehouse_id
                              WHERE r2.region IS NOT DISTINCT FROM r.region)) AS pending_changes,
       MIN(c.date_added) AS oldest,
       CAST(FLOOR(date_diff('microsecond', MIN(c.date_added), TIMESTAMP '2025-01-01 00:00:00') / 3600000000.0) AS BIGINT) AS max_wait_hours,
       COUNT(*) FILTER (WHERE c.date_added IS NULL) AS undated
FROM stock_changes c LEFT JOIN regions r ON r.warehouse_id = c.warehouse_id
GROUP BY r.region
