c AS (SELECT provider_ccn, fiscal_year, line_code, cell_value,
        max(CASE WHEN line_code = '00100' THEN cell_value END) OVER (PARTITION BY provider_ccn, fiscal_year) AS base
      FROM latest WHERE worksheet = 'G300000' AND col_code = '00100')
SELECT provider_ccn, fiscal_year, line_code, cell_value, CASE WHEN base > 0 THEN cell_value / base * 100 END AS pct_of_revenue FROM c
