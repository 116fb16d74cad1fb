WITH {records}
SELECT message_id, route, line_no,
       CASE WHEN NOT balanced THEN 'unbalanced_quote' ELSE 'field_count' END AS reason,
       CASE WHEN balanced THEN CAST(len(f) AS INTEGER) END AS fields,
       regexp_replace(record, '[\r\n]+$', '') AS raw
FROM split
WHERE route IN ('order_import', 'payment_import')
  AND (NOT balanced OR len(f) <> CASE route WHEN 'order_import' THEN 24 ELSE 21 END)
