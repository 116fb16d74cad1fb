WITH {order_line_products}, {verdicts}
SELECT v.message_id, v.client_order_ref, d.carrier_ref, h.shipping_price
FROM verdicts v JOIN order_headers h USING (message_id, client_order_ref) JOIN delivery d USING (message_id, client_order_ref)
WHERE v.reason IS NULL
