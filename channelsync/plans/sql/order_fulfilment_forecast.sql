WITH {promised}, {verdicts},
queue AS (
  SELECT lp.message_id, lp.line_no, lp.client_order_ref, lp.product_id, lp.qty,
         SUM(lp.qty) OVER (PARTITION BY lp.product_id ORDER BY lp.received_at, lp.message_id, lp.line_no) AS needed,
         COALESCE(a.available, 0) AS available
  FROM line_products lp JOIN verdicts v USING (message_id, client_order_ref) LEFT JOIN atp a ON a.product_id = lp.product_id
  WHERE v.reason IS NULL AND lp.supply_class = 'stocked'
),
supply AS (
  SELECT product_id, due_at, SUM(SUM(product_qty)) OVER (PARTITION BY product_id ORDER BY due_at) AS supplied
  FROM purchase_orders WHERE due_at IS NOT NULL GROUP BY product_id, due_at
),
ready AS (
  SELECT q.*, CASE WHEN q.needed > q.available THEN
           (SELECT MIN(s.due_at) FROM supply s WHERE s.product_id = q.product_id AND q.available + s.supplied >= q.needed) END AS ready_at
  FROM queue q
)
SELECT r.message_id, r.line_no, r.client_order_ref, r.product_id, r.qty, r.needed,
       CASE WHEN r.needed <= r.available THEN 'stock' WHEN r.ready_at IS NOT NULL THEN 'inbound' ELSE 'none' END AS source,
       r.ready_at, p.promised_at,
       COALESCE((r.needed > r.available AND r.ready_at IS NULL) OR r.ready_at > p.promised_at, FALSE) AS late
FROM ready r LEFT JOIN promised p USING (message_id, client_order_ref)
