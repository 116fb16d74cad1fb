WITH shared AS (SELECT default_code, COUNT(*) AS n FROM products WHERE default_code IS NOT NULL GROUP BY default_code),
tagged AS (
  SELECT p.product_id, p.default_code,
         CASE WHEN p.default_code IS NULL THEN 'missing'
              WHEN regexp_full_match(p.default_code, '\s*') THEN 'blank'
              WHEN p.default_code = 'NULL' THEN 'null_text'
              WHEN regexp_matches(p.default_code, '^\s|\s$') THEN 'untrimmed'
              WHEN s.n > 1 THEN 'duplicate' END AS issue,
         COALESCE(s.n, 0) AS sharing
  FROM products p LEFT JOIN shared s ON s.default_code = p.default_code
)
SELECT * FROM tagged WHERE issue IS NOT NULL
