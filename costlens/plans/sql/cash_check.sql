four AS (
  SELECT provider_ccn, fiscal_year,
    max(cell_value) FILTER (worksheet = 'G000000' AND line_code = '00100') AS cash,
    max(cell_value) FILTER (worksheet = 'G000000' AND line_code = '03600') AS assets,
    max(cell_value) FILTER (worksheet = 'G000000' AND line_code = '05100') AS owed,
    max(cell_value) FILTER (worksheet = 'G300000' AND line_code = '02900') AS income
  FROM latest WHERE col_code = '00100' GROUP BY ALL
),
pairs AS (
  SELECT now.provider_ccn, now.fiscal_year,
    now.income - ((now.assets - now.cash) - (old.assets - old.cash)) + now.owed - old.owed AS derived_change,
    now.cash - old.cash AS actual_change
  FROM four now JOIN four old ON old.provider_ccn = now.provider_ccn AND old.fiscal_year + 1 = now.fiscal_year
)
SELECT *, derived_change - actual_change AS variance,
  CASE WHEN abs(derived_change - actual_change) < 100 THEN 'PASS'
       WHEN abs(derived_change - actual_change) < 1000 THEN 'WARNING' ELSE 'FAIL' END AS status
FROM pairs WHERE derived_change IS NOT NULL
