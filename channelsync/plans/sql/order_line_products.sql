WITH {order_line_products}
SELECT message_id, line_no, client_order_ref, sku, product_id, route_id, brand, supply_class, line_status
FROM line_products
