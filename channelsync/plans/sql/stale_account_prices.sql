WITH {price_targets}, {price_lists},
published AS (
  SELECT t.partner_id, t.pricelist_id, MAX(m.received_at) AS last_published_at
  FROM targets t JOIN edi_messages m USING (message_id) JOIN list_verdicts v ON v.pricelist_id = t.pricelist_id
  WHERE t.reason IS NULL AND v.reason IS NULL GROUP BY t.partner_id, t.pricelist_id
)
SELECT p.partner_id, p.pricelist_id, p.last_published_at, COUNT(*) AS changed_prices,
       COUNT(DISTINCT x.sku) AS changed_skus, MAX(l.write_date) AS last_change_at
FROM published p JOIN matrix x ON x.pricelist_id = p.pricelist_id JOIN price_lines l ON l.line_id = x.line_id
WHERE l.write_date > p.last_published_at
GROUP BY p.partner_id, p.pricelist_id, p.last_published_at
