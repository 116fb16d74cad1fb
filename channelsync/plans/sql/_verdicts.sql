{delivery},
partner_by_ref AS (SELECT ref, MIN(partner_id) AS partner_id FROM partners WHERE ref IS NOT NULL GROUP BY ref),
checked AS (
  SELECT h.message_id, h.client_order_ref, h.received_at, pr.partner_id,
         (SELECT arg_min(lp.line_status, lp.line_no) FROM line_products lp
           WHERE lp.message_id = h.message_id AND lp.client_order_ref = h.client_order_ref AND lp.line_status <> 'ok') AS bad_status,
         (SELECT MIN(lp.line_no) FROM line_products lp
           WHERE lp.message_id = h.message_id AND lp.client_order_ref = h.client_order_ref AND lp.line_status <> 'ok') AS bad_line,
         d.carrier_ref, h.commitment_date, h.value_sum
  FROM order_headers h
  LEFT JOIN partner_by_ref pr ON pr.ref = h.account
  LEFT JOIN delivery d ON d.message_id = h.message_id AND d.client_order_ref = h.client_order_ref
),
own AS (
  SELECT *,
    CASE WHEN bad_status IS NOT NULL THEN bad_status
         WHEN carrier_ref IS NULL THEN 'no_delivery_type'
         WHEN NOT (commitment_date = '' OR (regexp_full_match(commitment_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00')
                   AND try_strptime(commitment_date, '%Y-%m-%dT%H:%M:%S+00:00') IS NOT NULL)) THEN 'bad_requested_date'
         WHEN value_sum = 0 THEN 'zero_value' END AS own_reason
  FROM checked
),
verdicts AS (
  SELECT o.message_id, o.client_order_ref, o.partner_id,
    CASE WHEN o.partner_id IS NULL THEN 'unknown_partner'
         WHEN EXISTS (SELECT 1 FROM own e WHERE e.partner_id = o.partner_id AND e.client_order_ref = o.client_order_ref
                        AND e.own_reason IS NULL
                        AND (e.received_at < o.received_at OR (e.received_at = o.received_at AND e.message_id < o.message_id)))
              THEN 'duplicate'
         ELSE o.own_reason END AS reason,
    o.bad_line
  FROM own o
)
