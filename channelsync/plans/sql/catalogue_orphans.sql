WITH {flat_variants}
SELECT channel_sku, COUNT(DISTINCT variant_id) AS variants, COUNT(*) AS responses, MAX(fetched_at) AS last_seen
FROM flat_variants f
WHERE error IS NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.default_code = f.channel_sku)
  AND NOT EXISTS (SELECT 1 FROM aliases a WHERE a.name = f.channel_sku)
GROUP BY channel_sku
