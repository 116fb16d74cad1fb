{flat_variants},
latest AS (
  SELECT requested_sku, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM variant_responses WHERE location_gid = 'gid://shop/Location/7001' GROUP BY requested_sku
),
variant_match AS (
  SELECT f.requested_sku AS sku, f.response_id,
         CASE WHEN f.error IS NOT NULL THEN f.error WHEN f.available IS NULL THEN 'no_level' ELSE 'matched' END AS status,
         f.variant_id, f.inventory_item_id, f.inventory_item_gid, f.item_gid_b64, f.available
  FROM flat_variants f JOIN latest l ON l.response_id = f.response_id
)
