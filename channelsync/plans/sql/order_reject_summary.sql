WITH {order_line_products}, {verdicts}
SELECT v.reason, COUNT(*) AS orders, SUM(h.lines) AS lines, COUNT(DISTINCT h.account) AS accounts,
       MIN(h.received_at) AS first_received, MAX(h.received_at) AS last_received
FROM verdicts v JOIN order_headers h USING (message_id, client_order_ref)
WHERE v.reason IS NOT NULL GROUP BY v.reason
