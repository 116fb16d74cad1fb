WITH {manifest},
sku_prices AS (
  SELECT m.pricelist_id, m.sku, c.chunk_no, json_group_object(m.carrier_ref, m.price) AS prices
  FROM matrix m JOIN chunks c ON c.pricelist_id = m.pricelist_id AND c.sku = m.sku
  GROUP BY m.pricelist_id, m.sku, c.chunk_no
),
chunk_docs AS (
  SELECT pricelist_id, chunk_no, json_group_object(sku, prices) AS value FROM sku_prices GROUP BY pricelist_id, chunk_no
),
masters AS (
  SELECT message_id, company_gid, COUNT(*) AS chunks,
         json_object('date', any_value(date), 'delivery_methods', to_json(any_value(delivery_methods)),
                     'currency', json_object('code', any_value(currency_code), 'symbol', any_value(currency_symbol)),
                     'data', json_group_object(CAST(chunk_no AS VARCHAR), json_object('first', first, 'last', last))) AS value
  FROM manifest GROUP BY message_id, company_gid
)
SELECT a.message_id, a.company_gid AS owner, 'custom' AS namespace, 'erp_pricing_' || CAST(d.chunk_no AS VARCHAR) AS key,
       'json' AS type, CAST(d.value AS VARCHAR) AS value, d.chunk_no AS send_order
FROM accepted a JOIN chunk_docs d ON d.pricelist_id = a.pricelist_id
UNION ALL
SELECT message_id, company_gid, 'custom', 'erp_pricing_master', 'json', CAST(value AS VARCHAR), CAST(chunks AS INTEGER)
FROM masters
