account_refs AS (SELECT ref, MIN(partner_id) AS partner_id FROM partners WHERE ref IS NOT NULL GROUP BY ref),
resolved AS (
  SELECT m.message_id, m.external_id AS customer_ref, a.partner_id, p.pricelist_id AS list_id, p.company_gid AS gid,
         EXISTS (SELECT 1 FROM pricelists l WHERE l.pricelist_id = p.pricelist_id) AS list_ok
  FROM edi_messages m
  LEFT JOIN account_refs a ON a.ref = m.external_id
  LEFT JOIN partners p ON p.partner_id = a.partner_id
  WHERE m.route = 'price_request'
),
targets AS (
  SELECT message_id, customer_ref, partner_id,
         CASE WHEN list_ok THEN list_id END AS pricelist_id,
         CASE WHEN partner_id IS NOT NULL AND list_ok AND COALESCE(gid, '') <> '' THEN gid END AS company_gid,
         CASE WHEN partner_id IS NULL THEN 'no_partner' WHEN NOT list_ok THEN 'no_pricelist'
              WHEN COALESCE(gid, '') = '' THEN 'no_company' END AS reason
  FROM resolved
)
