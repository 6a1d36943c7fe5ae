c AS (SELECT provider_ccn, fiscal_year, line_code, cell_value,
             sum(cell_value) OVER (PARTITION BY provider_ccn, fiscal_year) AS tot
      FROM a000 WHERE col_code = '00700' AND CAST(line_code AS INTEGER) < 11800)
SELECT provider_ccn, fiscal_year, line_code, cell_value, CASE WHEN tot <> 0 THEN cell_value / tot * 100 END AS share_pct FROM c
