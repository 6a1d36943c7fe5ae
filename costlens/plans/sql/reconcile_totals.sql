d AS (SELECT provider_ccn, fiscal_year, worksheet, left(line_code, -2) || '00' AS parent_line, col_code,
             sum(cell_value) AS detail_sum
      FROM latest WHERE NOT ends_with(line_code, '00') GROUP BY ALL)
SELECT d.provider_ccn, d.fiscal_year, d.worksheet, d.parent_line, d.col_code, d.detail_sum, p.cell_value AS reported,
       p.cell_value - d.detail_sum AS difference
FROM d LEFT JOIN latest p ON p.provider_ccn = d.provider_ccn AND p.fiscal_year = d.fiscal_year
  AND p.worksheet = d.worksheet AND p.line_code = d.parent_line AND p.col_code = d.col_code
