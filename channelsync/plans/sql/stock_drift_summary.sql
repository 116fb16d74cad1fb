WITH {reconciled}
SELECT message_id, route, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       COUNT(*) FILTER (WHERE status = 'No Change') AS unchanged,
       COUNT(*) FILTER (WHERE status = 'Pending Update') AS pending,
       COUNT(*) FILTER (WHERE status = 'Pending Update' AND delta = 0) AS zero_deltas,
       COALESCE(SUM(abs(delta)) FILTER (WHERE status = 'Pending Update'), 0) AS abs_delta,
       COALESCE(SUM(delta), 0) AS net_delta,
       COUNT(DISTINCT batch_no) AS batches
FROM reconciled GROUP BY message_id, route
