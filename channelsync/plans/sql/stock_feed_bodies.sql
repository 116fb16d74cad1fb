WITH {feed_rows},
sent AS (
  SELECT * FROM feed_rows WHERE region = 'UK'
  ORDER BY date_added ASC NULLS LAST, product_id, region, default_code
  LIMIT 1000
),
fields AS (
  SELECT date_added, product_id, region, default_code,
         [CAST(product_id AS VARCHAR), CAST(CAST(potential_qty AS DECIMAL(28,3)) AS VARCHAR), default_code, region,
          strftime(date_added, '%Y-%m-%d %H:%M:%S'), colour] AS vals
  FROM sent
),
lines AS (
  SELECT date_added, product_id, region, default_code,
         array_to_string(list_transform(vals, lambda x: CASE WHEN x IS NULL THEN ''
                                                     WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
                                                     ELSE x END), ',') AS line
  FROM fields
)
SELECT 'UK' AS feed, COUNT(*) AS rows,
       'product_id,potential_qty,default_code,region,date_added,colour' || chr(13) || chr(10)
       || string_agg(line, chr(13) || chr(10) ORDER BY date_added ASC NULLS LAST, product_id, region, default_code)
       || chr(13) || chr(10) AS body
FROM lines
HAVING COUNT(*) > 0
