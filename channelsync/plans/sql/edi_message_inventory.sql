WITH flagged AS (
  SELECT m.route, CAST(m.received_at AS DATE) AS day, octet_length(encode(m.body)) AS bytes,
    (length(m.body) > 0 AND EXISTS (
       SELECT 1 FROM edi_messages e
       WHERE e.route = m.route AND e.body = m.body
         AND (e.received_at < m.received_at OR (e.received_at = m.received_at AND e.message_id < m.message_id)))) AS replay,
    (m.received_at < (SELECT MAX(e.received_at) FROM edi_messages e WHERE e.message_id < m.message_id)) AS late
  FROM edi_messages m
)
SELECT route, day, COUNT(*) AS messages, SUM(bytes) AS bytes,
       COUNT(*) FILTER (WHERE replay) AS replays, COUNT(*) FILTER (WHERE late) AS late
FROM flagged GROUP BY route, day
