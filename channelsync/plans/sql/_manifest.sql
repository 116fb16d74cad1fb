{price_targets}, {price_lists},
accepted AS (
  SELECT t.* FROM targets t
  WHERE t.reason IS NULL AND t.pricelist_id IN (SELECT pricelist_id FROM list_verdicts WHERE reason IS NULL)
),
methods AS (
  SELECT e.partner_id, list(c.ref ORDER BY e.pos) AS methods
  FROM (SELECT partner_id, unnest(carrier_ids) AS carrier_id, generate_subscripts(carrier_ids, 1) AS pos FROM partners) e
  JOIN carriers c ON c.carrier_id = e.carrier_id
  GROUP BY e.partner_id
),
bounds AS (SELECT pricelist_id, chunk_no, MIN(sku) AS first, MAX(sku) AS last FROM chunks GROUP BY pricelist_id, chunk_no),
manifest AS (
  SELECT a.message_id, a.pricelist_id, a.company_gid, b.chunk_no, b.first, b.last, '2025-01-01 00:00' AS date,
         cu.name AS currency_code, cu.symbol AS currency_symbol, COALESCE(m.methods, []) AS delivery_methods
  FROM accepted a
  JOIN bounds b ON b.pricelist_id = a.pricelist_id
  LEFT JOIN pricelists pl ON pl.pricelist_id = a.pricelist_id
  LEFT JOIN currencies cu ON cu.currency_id = pl.currency_id
  LEFT JOIN methods m ON m.partner_id = a.partner_id
)
