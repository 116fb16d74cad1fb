WITH {payment_lines}
SELECT o.message_id, o.order_number, o.account, 'unknown_partner' AS reason
FROM payment_orders o WHERE NOT EXISTS (SELECT 1 FROM partner_refs pr WHERE pr.ref = o.account)
