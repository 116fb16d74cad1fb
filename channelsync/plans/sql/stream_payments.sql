WITH {payment_lines}
SELECT message_id, payment_reference, partner_id, currency_id, amount FROM payments
