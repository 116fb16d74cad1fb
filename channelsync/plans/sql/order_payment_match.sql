WITH {order_line_products}, {verdicts}, {payment_lines}
SELECT v.message_id, v.client_order_ref, v.partner_id,
       (SELECT COUNT(*) FROM payments p WHERE p.payment_reference = v.client_order_ref AND p.partner_id = v.partner_id) AS payments,
       (SELECT SUM(p.amount) FROM payments p WHERE p.payment_reference = v.client_order_ref AND p.partner_id = v.partner_id) AS paid_amount,
       (SELECT SUM(lp.qty * lp.price) FROM line_products lp WHERE lp.message_id = v.message_id AND lp.client_order_ref = v.client_order_ref) AS lines_value,
       CASE (SELECT COUNT(*) FROM payments p WHERE p.payment_reference = v.client_order_ref AND p.partner_id = v.partner_id)
            WHEN 0 THEN 'unpaid' WHEN 1 THEN 'paid' ELSE 'paid_repeatedly' END AS status
FROM verdicts v WHERE v.reason IS NULL
