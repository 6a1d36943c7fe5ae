h AS (SELECT report_id, fiscal_year FROM rpt)
SELECT c.report_id, c.worksheet, c.line_code, c.col_code, c.cell_value,
  CASE WHEN c.line_code IS NULL OR c.col_code IS NULL
            OR NOT (regexp_full_match(trim(c.line_code), '[0-9]+') AND length(trim(c.line_code)) <= 5
                    AND regexp_full_match(trim(c.col_code), '[0-9]+') AND length(trim(c.col_code)) <= 5) THEN 'bad code'
       WHEN c.worksheet IS NULL THEN 'null worksheet'
       WHEN c.cell_value IS NULL THEN 'null value'
       WHEN h.report_id IS NULL THEN 'missing header'
       WHEN h.fiscal_year IS NULL THEN 'bad fiscal year' END AS reason
FROM report_cells c LEFT JOIN h USING (report_id)
WHERE reason IS NOT NULL
