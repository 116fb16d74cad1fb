WITH {order_line_products}, {verdicts}, {price_lists}
SELECT lp.message_id, lp.line_no, lp.client_order_ref, v.partner_id, p.pricelist_id, lp.sku, d.carrier_ref,
       lp.price AS charged, m.price AS list_price, lp.price - m.price AS difference
FROM line_products lp
JOIN verdicts v USING (message_id, client_order_ref)
JOIN delivery d USING (message_id, client_order_ref)
LEFT JOIN partners p ON p.partner_id = v.partner_id
LEFT JOIN matrix m ON m.pricelist_id = p.pricelist_id AND m.sku = lp.sku AND m.carrier_ref = d.carrier_ref
WHERE v.reason IS NULL
