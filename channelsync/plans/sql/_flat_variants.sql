parsed AS (
  SELECT r.*,
         CASE WHEN r.status_code = 200 AND json_valid(r.body) THEN json_extract(r.body, '$.data.productVariants.edges') END AS edges_json
  FROM variant_responses r
),
flat AS (
  SELECT response_id, requested_sku, location_gid, fetched_at,
         CASE WHEN status_code <> 200 THEN 'http_error'
              WHEN edges_json IS NULL OR json_type(edges_json) <> 'ARRAY' THEN 'invalid_structure'
              WHEN json_array_length(edges_json) = 0 THEN 'no_data' END AS error,
         edges_json
  FROM parsed
),
flat_variants AS (
  SELECT response_id, requested_sku, location_gid, fetched_at, error,
         CASE WHEN error IS NULL THEN CAST(json_array_length(edges_json) AS INTEGER) END AS edges,
         CASE WHEN error IS NULL THEN TRY_CAST(string_split(json_extract_string(edges_json, '$[0].node.id'), '/')[-1] AS BIGINT) END AS variant_id,
         CASE WHEN error IS NULL THEN TRY_CAST(string_split(json_extract_string(edges_json, '$[0].node.product.id'), '/')[-1] AS BIGINT) END AS product_id,
         CASE WHEN error IS NULL THEN json_extract_string(edges_json, '$[0].node.product.title') END AS product_title,
         CASE WHEN error IS NULL THEN json_extract_string(edges_json, '$[0].node.sku') END AS channel_sku,
         CASE WHEN error IS NULL THEN TRY_CAST(string_split(json_extract_string(edges_json, '$[0].node.inventoryItem.id'), '/')[-1] AS BIGINT) END AS inventory_item_id,
         CASE WHEN error IS NULL THEN json_extract_string(edges_json, '$[0].node.inventoryItem.id') END AS inventory_item_gid,
         CASE WHEN error IS NULL THEN to_base64(encode(json_extract_string(edges_json, '$[0].node.inventoryItem.id'))) END AS item_gid_b64,
         CASE WHEN error IS NULL THEN TRY_CAST(json_extract(edges_json, '$[0].node.inventoryItem.inventoryLevel.available') AS BIGINT) END AS available
  FROM flat
)
