{records},
payment_lines AS (
  SELECT message_id, line_no, f[1] AS payment_line_id, f[2] AS order_number, f[3] AS account,
         f[4] AS customer_email, f[5] AS billing_name, f[11] AS sku,
         TRY_CAST(trim(f[12]) AS DECIMAL(18,3)) AS quantity, TRY_CAST(trim(f[13]) AS DECIMAL(18,2)) AS price,
         TRY_CAST(trim(f[14]) AS DECIMAL(18,2)) AS total_price, f[18] AS currency, f[19] AS created_at,
         f[20] AS confirmed, f[21] AS payment_status
  FROM split WHERE route = 'payment_import' AND balanced AND len(f) = 21
),
payment_orders AS (
  SELECT message_id, order_number, arg_min(account, line_no) AS account,
         arg_min(total_price, line_no) AS total_price, arg_min(currency, line_no) AS currency
  FROM payment_lines GROUP BY message_id, order_number
),
partner_refs AS (SELECT ref, MIN(partner_id) AS partner_id FROM partners WHERE ref IS NOT NULL GROUP BY ref),
payments AS (
  SELECT o.message_id, o.order_number AS payment_reference, pr.partner_id,
         (SELECT MIN(c.currency_id) FROM currencies c WHERE c.name = o.currency) AS currency_id,
         'inbound' AS payment_type, o.total_price AS amount, FALSE AS is_internal_transfer,
         CAST(91 AS BIGINT) AS destination_account_id, 'allocated' AS allocation_state, o.order_number AS ref
  FROM payment_orders o JOIN partner_refs pr ON pr.ref = o.account
)
