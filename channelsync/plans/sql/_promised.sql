{shortages}, {delivery},
base AS (
  SELECT h.message_id, h.client_order_ref, d.lead_days, h.commitment_date,
         CASE WHEN CAST(h.received_at AS TIME) > TIME '16:30:00' THEN h.received_at + INTERVAL 1 DAY ELSE h.received_at END AS start_at,
         (SELECT MAX(s.next_po_at) FROM shortages s WHERE s.message_id = h.message_id AND s.client_order_ref = h.client_order_ref) AS po
  FROM order_headers h JOIN delivery d USING (message_id, client_order_ref)
  WHERE d.lead_days IS NOT NULL
),
staged AS (
  SELECT *, CASE WHEN po IS NOT NULL AND po > start_at THEN po ELSE start_at END AS backorder_at,
         CASE WHEN regexp_full_match(commitment_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00')
              THEN try_strptime(commitment_date, '%Y-%m-%dT%H:%M:%S+00:00') END AS requested_at
  FROM base
),
computed AS (
  SELECT s.*,
    (SELECT MIN(d) FROM (
       SELECT s.backorder_at + INTERVAL (k) DAY AS d,
              SUM(CASE WHEN isodow(s.backorder_at + INTERVAL (k) DAY) <= 5 THEN 1 ELSE 0 END) OVER (ORDER BY k) AS counted
       FROM range(1, 40) AS r(k)) t
     WHERE counted = s.lead_days AND isodow(d) <= 5) AS computed_at
  FROM staged s
),
promised AS (
  SELECT message_id, client_order_ref, start_at, backorder_at, lead_days, computed_at, CAST(requested_at AS TIMESTAMP) AS requested_at,
         CASE WHEN requested_at > computed_at THEN CAST(requested_at AS TIMESTAMP) ELSE computed_at END AS promised_at
  FROM computed
)
