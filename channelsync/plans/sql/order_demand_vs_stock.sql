WITH {order_line_products}, {atp}, {verdicts},
demand AS (
  SELECT lp.product_id, COUNT(*) AS order_lines, COUNT(DISTINCT (lp.message_id, lp.client_order_ref)) AS orders,
         SUM(lp.qty) AS ordered_qty
  FROM line_products lp JOIN verdicts v USING (message_id, client_order_ref)
  WHERE v.reason IS NULL AND lp.line_status = 'ok' GROUP BY lp.product_id
)
SELECT d.product_id, d.order_lines, d.orders, d.ordered_qty, COALESCE(a.available, 0) AS available,
       GREATEST(d.ordered_qty - COALESCE(a.available, 0), 0) AS shortfall
FROM demand d LEFT JOIN atp a USING (product_id)
