WITH {order_line_products}, {verdicts}, {payment_lines},
entries AS (
  SELECT v.message_id, v.client_order_ref AS reference, v.partner_id, 'order' AS entry, h.received_at AS booked_at,
         (SELECT pl.currency_id FROM partners p JOIN pricelists pl USING (pricelist_id) WHERE p.partner_id = v.partner_id) AS currency_id,
         COALESCE((SELECT SUM(lp.qty * lp.price) FROM line_products lp
                    WHERE lp.message_id = v.message_id AND lp.client_order_ref = v.client_order_ref), 0)
           + COALESCE(h.shipping_price, 0) AS amount
  FROM verdicts v JOIN order_headers h USING (message_id, client_order_ref) WHERE v.reason IS NULL
  UNION ALL
  SELECT p.message_id, p.payment_reference, p.partner_id, 'payment',
         (SELECT MIN(m.received_at) FROM edi_messages m WHERE m.message_id = p.message_id), p.currency_id, -COALESCE(p.amount, 0)
  FROM payments p
)
SELECT *, SUM(amount) OVER (PARTITION BY partner_id, currency_id ORDER BY booked_at, message_id, reference) AS balance
FROM entries
