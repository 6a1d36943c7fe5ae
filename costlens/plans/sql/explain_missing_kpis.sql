all_cells AS (SELECT report_id, worksheet, line_code, col_code, cell_value FROM report_cells
              UNION ALL SELECT report_id, worksheet, line_code, col_code, cell_value FROM settlement_cells),
governed AS (
  SELECT r.provider_ccn, r.fiscal_year, c.worksheet, lpad(trim(c.line_code), CAST(greatest(5, length(trim(c.line_code))) AS INTEGER), '0') AS line,
         lpad(trim(c.col_code), CAST(greatest(5, length(trim(c.col_code))) AS INTEGER), '0') AS col, arg_min(c.cell_value, (r.filing_rank, -c.cell_value)) AS cell_value
  FROM all_cells c JOIN rk r USING (report_id)
  WHERE c.worksheet IS NOT NULL AND c.cell_value IS NOT NULL AND regexp_full_match(trim(c.line_code), '[0-9]+') AND regexp_full_match(trim(c.col_code), '[0-9]+')
  GROUP BY ALL),
wanted AS (SELECT y.provider_ccn, y.fiscal_year, t.* FROM (SELECT DISTINCT provider_ccn, fiscal_year FROM governed) y, kpi_terms t),
amounts AS (
  SELECT w.provider_ccn, w.fiscal_year, w.kpi_name, w.side, w.worksheet, w.year_shift, w.line_from, w.line_to, w.col_code,
         sum(g.cell_value) * any_value(w.factor) AS amount
  FROM wanted w LEFT JOIN governed g ON g.provider_ccn = w.provider_ccn AND g.fiscal_year = w.fiscal_year + w.year_shift AND g.worksheet = w.worksheet
    AND g.col = w.col_code AND g.line BETWEEN w.line_from AND w.line_to
  GROUP BY ALL),
sides AS (
  SELECT provider_ccn, fiscal_year, kpi_name, bool_or(year_shift = -1 AND amount IS NULL) AS no_prior, sum(amount) FILTER (side = 'numerator') AS num,
         sum(amount) FILTER (side = 'denominator') AS den, bool_or(side = 'denominator') AS is_ratio,
         coalesce(list_sort(list(DISTINCT worksheet) FILTER (amount IS NULL)), []) AS missing_worksheets
  FROM amounts GROUP BY ALL),
causes AS (
  SELECT *, CASE WHEN no_prior THEN 'prior_year' WHEN num IS NULL THEN 'numerator' WHEN is_ratio AND den IS NULL THEN 'denominator'
                 WHEN is_ratio AND den = 0 THEN 'zero_denominator' END AS cause
  FROM sides)
SELECT provider_ccn, fiscal_year, kpi_name, cause, missing_worksheets FROM causes WHERE cause IS NOT NULL
