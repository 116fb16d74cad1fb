{records},
order_lines AS (
  SELECT message_id, line_no, received_at,
         f[1] AS client_order_ref, f[2] AS account, f[3] AS sku, f[6] AS qty_text,
         TRY_CAST(trim(f[6]) AS DECIMAL(18,3)) AS qty, TRY_CAST(trim(f[7]) AS DECIMAL(18,2)) AS price,
         f[9] AS contact, f[10] AS company, f[11] AS street, f[12] AS street2, f[13] AS city, f[14] AS state,
         f[15] AS postcode, f[16] AS country, f[17] AS phone, f[18] AS mobile, f[19] AS commitment_date,
         f[21] AS shipping_title, TRY_CAST(trim(f[22]) AS DECIMAL(18,2)) AS shipping_price, f[23] AS email,
         f[24] AS delivery_instructions
  FROM split WHERE route = 'order_import' AND balanced AND len(f) = 24
)
