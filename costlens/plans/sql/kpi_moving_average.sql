SELECT provider_ccn, fiscal_year,
  avg(total_revenue) OVER w3 AS total_revenue_ma3, avg(total_operating_expenses) OVER w3 AS total_operating_expenses_ma3,
  avg(net_income) OVER w3 AS net_income_ma3,
  sum(total_revenue) OVER (PARTITION BY provider_ccn ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_running
FROM fin
WINDOW w3 AS (PARTITION BY provider_ccn ORDER BY fiscal_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
