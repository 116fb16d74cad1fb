WITH edges AS (
  SELECT unnest(json_extract(body, '$.data.productVariants.edges[*].node')) AS node
  FROM variant_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(json_extract(body, '$.data.productVariants.edges')) = 'ARRAY'
),
keyed AS (
  SELECT DISTINCT lower(trim(json_extract_string(node, '$.sku'), ' ')) AS sku_key,
         TRY_CAST(string_split(json_extract_string(node, '$.id'), '/')[-1] AS BIGINT) AS variant_id
  FROM edges
)
SELECT sku_key, COUNT(*) AS variants, list(variant_id ORDER BY variant_id) AS variant_ids
FROM keyed WHERE variant_id IS NOT NULL GROUP BY sku_key HAVING COUNT(*) > 1
