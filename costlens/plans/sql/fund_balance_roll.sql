w AS (SELECT provider_ccn, fiscal_year,
        max(CASE WHEN line_code = '00100' THEN cell_value END) AS beginning,
        max(CASE WHEN line_code = '01900' THEN cell_value END) AS ending,
        max(CASE WHEN line_code = '00200' THEN cell_value END) AS net_income
      FROM latest WHERE worksheet = 'G100000' AND col_code = '00100' GROUP BY ALL)
SELECT provider_ccn, fiscal_year, beginning, ending, ending - beginning AS change, net_income
FROM w WHERE beginning IS NOT NULL OR ending IS NOT NULL
