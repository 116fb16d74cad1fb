WITH {shortages}, {delivery}, {verdicts}
SELECT s.message_id, s.line_no, 0 AS note_no,
       'PO Date: ' || COALESCE(strftime(s.next_po_at, '%Y-%m-%d %H:%M:%S'), '0') || '!' AS note
FROM shortages s JOIN verdicts v USING (message_id, client_order_ref) WHERE v.reason IS NULL
UNION ALL
SELECT s.message_id, s.line_no, 1, 'No PO found for: ' || s.sku || '!'
FROM shortages s JOIN verdicts v USING (message_id, client_order_ref) WHERE v.reason IS NULL AND s.next_po_at IS NULL
