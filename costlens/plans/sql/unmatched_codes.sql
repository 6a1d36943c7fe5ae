SELECT l.worksheet, l.line_code, l.col_code, count(*) AS cells, count(DISTINCT l.provider_ccn) AS providers
FROM latest l
WHERE l.worksheet IN ('G000000','G100000','G200000','G300000','A000000')
  AND NOT EXISTS (SELECT 1 FROM code_names n WHERE n.worksheet = l.worksheet AND n.line_code = l.line_code AND n.col_code = l.col_code)
GROUP BY ALL
