w AS (SELECT provider_ccn, fiscal_year,
        max(CASE WHEN line_code = '00300' THEN cell_value END) AS npr,
        max(CASE WHEN line_code = '00400' THEN cell_value END) AS opex,
        max(CASE WHEN line_code = '02500' THEN cell_value END) AS oth,
        max(CASE WHEN line_code = '02800' THEN cell_value END) AS othx,
        max(CASE WHEN line_code = '02900' THEN cell_value END) AS ni
      FROM latest WHERE worksheet = 'G300000' AND col_code = '00100' GROUP BY ALL),
r AS (SELECT provider_ccn, fiscal_year, ni AS reported_net_income,
             coalesce(npr, 0) - coalesce(opex, 0) + coalesce(oth, 0) - coalesce(othx, 0) AS recomputed
      FROM w WHERE ni IS NOT NULL)
SELECT provider_ccn, fiscal_year, reported_net_income, recomputed, reported_net_income - recomputed AS variance,
       CASE WHEN abs(reported_net_income - recomputed) <= 1.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
