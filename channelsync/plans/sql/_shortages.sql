{order_line_products},
{atp},
shortages AS (
  SELECT lp.message_id, lp.line_no, lp.client_order_ref, lp.product_id, lp.sku, lp.qty,
         COALESCE(a.available, 0) AS available,
         (SELECT MIN(po.due_at) FROM purchase_orders po
          WHERE po.product_id = lp.product_id AND po.due_at >= lp.received_at) AS next_po_at
  FROM line_products lp LEFT JOIN atp a ON a.product_id = lp.product_id
  WHERE lp.line_status = 'ok' AND lp.supply_class = 'stocked'
    AND COALESCE(a.available, 0) < trunc(lp.qty)
)
