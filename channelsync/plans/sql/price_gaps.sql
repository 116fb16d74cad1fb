WITH {manifest},
req_methods AS (SELECT DISTINCT message_id, pricelist_id, unnest(delivery_methods) AS method FROM manifest)
SELECT r.message_id, r.method,
       (SELECT COUNT(DISTINCT sku) FROM matrix m WHERE m.pricelist_id = r.pricelist_id) AS skus,
       (SELECT COUNT(DISTINCT sku) FROM matrix m WHERE m.pricelist_id = r.pricelist_id)
       - (SELECT COUNT(DISTINCT sku) FROM matrix m WHERE m.pricelist_id = r.pricelist_id AND m.carrier_ref = r.method) AS missing
FROM req_methods r WHERE r.method IS NOT NULL
