SELECT c.report_id, r.provider_ccn, r.state_code, r.fiscal_year, c.worksheet, c.line_code, c.col_code,
       max(c.cell_value) AS cell_value, r.report_status, r.process_date
FROM vcells c JOIN rk r USING (report_id)
GROUP BY ALL
