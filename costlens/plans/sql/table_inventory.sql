alltab AS (
  SELECT 'load_balance_sheet' AS table_name, provider_ccn, fiscal_year FROM bs
  UNION ALL SELECT 'load_fund_balance_changes', provider_ccn, fiscal_year FROM fbc
  UNION ALL SELECT 'load_patient_revenue', provider_ccn, fiscal_year FROM rev
  UNION ALL SELECT 'load_revenue_expenses', provider_ccn, fiscal_year FROM rexp
  UNION ALL SELECT 'load_costs_a000', provider_ccn, fiscal_year FROM a000
  UNION ALL SELECT 'load_costs_b100', provider_ccn, fiscal_year FROM b100
)
SELECT table_name, count(*) AS rows, count(DISTINCT provider_ccn) AS hospitals, min(fiscal_year) AS first_year,
       max(fiscal_year) AS last_year
FROM alltab GROUP BY ALL
