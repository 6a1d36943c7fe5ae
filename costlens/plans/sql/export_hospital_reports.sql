lines AS (
  SELECT provider_ccn, fiscal_year, 'balance_sheet' AS report, cell_value AS value FROM bs
  UNION ALL SELECT provider_ccn, fiscal_year, 'income_statement', cell_value FROM rexp
  UNION ALL SELECT provider_ccn, fiscal_year, 'patient_revenue', cell_value FROM rev
  UNION ALL SELECT provider_ccn, fiscal_year, 'fund_balance_changes', cell_value FROM fbc
  UNION ALL SELECT provider_ccn, fiscal_year, 'cost_allocation', cell_value FROM b100
  UNION ALL SELECT provider_ccn, fiscal_year, 'utilization', cell_value FROM latest WHERE worksheet = 'S300001'
  UNION ALL SELECT provider_ccn, fiscal_year, 'kpis', value FROM ext_long)
SELECT provider_ccn, fiscal_year, report, count(*) AS line_count, sum(value) AS value_total FROM lines GROUP BY ALL
