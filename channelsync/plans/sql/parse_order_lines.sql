WITH {order_lines}
SELECT * FROM order_lines
