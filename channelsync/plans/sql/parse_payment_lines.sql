WITH {payment_lines}
SELECT * FROM payment_lines
