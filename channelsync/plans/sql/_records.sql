records AS (
  SELECT m.message_id, m.route, m.received_at, m.external_id,
         CAST(generate_subscripts(regexp_extract_all(m.body, '(?:"[^"]*"|"[^"]*\z|[^"\r\n])+'), 1) - 1 AS INTEGER) AS line_no,
         unnest(regexp_extract_all(m.body, '(?:"[^"]*"|"[^"]*\z|[^"\r\n])+')) AS record
  FROM edi_messages m
),
split AS (
  SELECT *, (length(record) - length(replace(record, '"', ''))) % 2 = 0 AS balanced,
         list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM records
)
