SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code,
  trim(regexp_replace(n.line_name, '^Rev&Exp ', '')) AS line_name,
  CASE WHEN line_code <= '00300' THEN 'Patient revenue' WHEN line_code <= '00400' THEN 'Operating expenses'
       WHEN line_code <= '00500' THEN 'Operating income' WHEN line_code <= '02500' THEN 'Other income'
       WHEN line_code <= '02600' THEN 'Total income' WHEN line_code <= '02800' THEN 'Other expenses'
       WHEN line_code <= '02900' THEN 'Net income' ELSE 'Other' END AS section,
  coalesce(regexp_matches(lower(trim(regexp_replace(n.line_name, '^Rev&Exp ', ''))), 'total|net |gross|sum of'), FALSE) AS is_subtotal,
  l.cell_value
FROM latest l LEFT JOIN names n USING (worksheet, line_code, col_code)
WHERE worksheet = 'G300000' AND col_code = '00100'
