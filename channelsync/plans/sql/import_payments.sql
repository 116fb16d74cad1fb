WITH {payment_lines}
SELECT * FROM payments
