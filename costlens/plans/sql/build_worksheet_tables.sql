SELECT l.state_code, l.fiscal_year, l.provider_ccn, g.fy_begin_date, g.fy_end_date, l.worksheet, l.line_code, l.col_code,
       n.report_name, n.line_name, n.column_name, l.cell_value
FROM latest l
LEFT JOIN (SELECT provider_ccn, fiscal_year, fy_begin_date, fy_end_date FROM rk WHERE filing_rank = 1) g
  USING (provider_ccn, fiscal_year)
LEFT JOIN names n USING (worksheet, line_code, col_code)
