{order_lines},
order_headers AS (
  SELECT message_id, client_order_ref, MIN(received_at) AS received_at,
         MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no, COUNT(*) AS lines,
         arg_min(account, line_no) AS account, arg_min(contact, line_no) AS contact,
         arg_min(company, line_no) AS company, arg_min(street, line_no) AS street,
         arg_min(postcode, line_no) AS postcode, arg_min(phone, line_no) AS phone,
         arg_min(commitment_date, line_no) AS commitment_date, arg_min(shipping_title, line_no) AS shipping_title,
         arg_min(shipping_price, line_no) AS shipping_price,
         arg_min(delivery_instructions, line_no) AS delivery_instructions,
         arg_max(sku, line_no) AS last_sku,
         CASE WHEN COUNT(*) FILTER (WHERE qty IS NULL OR price IS NULL) = 0 THEN SUM(qty * price) END AS order_value,
         SUM(qty * price) AS value_sum
  FROM order_lines GROUP BY message_id, client_order_ref
)
