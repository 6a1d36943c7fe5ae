parts AS (
  SELECT 'revenue' AS statement, 'G200000' AS worksheet, * EXCLUDE column_name FROM rev WHERE col_code = '00300'
  UNION ALL SELECT 'fund_balance', 'G100000', * EXCLUDE (level1, level2, level3, acc_name) FROM fbc WHERE col_code = '00100'
  UNION ALL SELECT 'costs', 'A000000', * EXCLUDE column_name FROM a000 WHERE col_code = '00700' AND line_code NOT IN ('11800', '20000')
),
named AS (
  SELECT p.provider_ccn, p.fiscal_year, p.statement, p.line_code, p.cell_value,
    coalesce(nullif(n.level1, ''), 'Other') AS l1, coalesce(nullif(n.level2, ''), 'Other') AS l2, coalesce(nullif(n.level3, ''), 'Other') AS l3
  FROM parts p LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE NOT coalesce(regexp_matches(lower(trim(p.line_name)), 'total|net |gross|sum of'), FALSE)
),
depths AS (
  SELECT n.*, d.depth, CASE WHEN depth > 0 THEN l1 END AS level1, CASE WHEN depth > 1 THEN l2 END AS level2,
    CASE WHEN depth > 2 THEN l3 END AS level3
  FROM named n, (VALUES (0), (1), (2), (3)) d(depth)
)
SELECT provider_ccn, fiscal_year, statement, depth, level1, level2, level3, sum(cell_value) AS total, min(line_code) AS first_line
FROM depths GROUP BY ALL
