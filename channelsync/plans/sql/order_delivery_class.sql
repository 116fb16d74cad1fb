WITH {order_line_products}, {delivery}
SELECT * FROM delivery
