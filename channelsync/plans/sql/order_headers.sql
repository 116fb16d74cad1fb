WITH {order_headers}
SELECT * EXCLUDE (value_sum) FROM order_headers
