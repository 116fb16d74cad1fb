delivery AS (
  SELECT h.message_id, h.client_order_ref,
         CASE WHEN contains(h.shipping_title, 'Next ') THEN 'next_day'
              WHEN contains(h.shipping_title, 'Delivery & Installation') THEN 'installation'
              WHEN contains(h.shipping_title, 'Economy') THEN 'five_seven'
              WHEN contains(h.shipping_title, 'Highlands and Islands') THEN 'five_seven' END AS carrier_ref,
         CAST(CASE WHEN last.brand = 'Atlas Oakworks' THEN (CASE WHEN last.supply_class = 'manufactured' THEN 10 ELSE 5 END)
              WHEN contains(h.shipping_title, 'Next ') THEN 1
              WHEN contains(h.shipping_title, 'Delivery & Installation') THEN 11
              WHEN contains(h.shipping_title, 'Economy') THEN 7
              WHEN contains(h.shipping_title, 'Highlands and Islands') THEN 7 END AS INTEGER) AS lead_days
  FROM order_headers h
  LEFT JOIN line_products last ON last.message_id = h.message_id AND last.line_no = h.last_line_no
)
