{records},
headers AS (SELECT message_id, f AS header FROM split WHERE route IN ('stock_feed_changed', 'stock_feed_full') AND line_no = 0),
feed_fields AS (
  SELECT s.message_id, s.route, s.line_no - 1 AS line_no,
         COALESCE(s.f[list_position(h.header, 'product_id')], '') AS product_id_text,
         COALESCE(s.f[list_position(h.header, 'potential_qty')], '') AS qty_text,
         COALESCE(s.f[list_position(h.header, 'default_code')], '') AS default_code,
         COALESCE(s.f[list_position(h.header, 'region')], '') AS region,
         COALESCE(s.f[list_position(h.header, 'date_added')], '') AS date_text,
         COALESCE(s.f[list_position(h.header, 'colour')], '') AS colour
  FROM split s JOIN headers h ON h.message_id = s.message_id
  WHERE s.route IN ('stock_feed_changed', 'stock_feed_full') AND s.line_no > 0
),
feed_lines AS (
  SELECT message_id, route, CAST(line_no AS INTEGER) AS line_no, TRY_CAST(trim(product_id_text) AS BIGINT) AS product_id, qty_text,
         CASE WHEN trim(qty_text) = '' THEN CAST(0 AS BIGINT)
              ELSE TRY_CAST(trunc(TRY_CAST(trim(qty_text) AS DECIMAL(38,9))) AS BIGINT) END AS qty,
         default_code, region,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS date_added,
         colour
  FROM feed_fields
)
