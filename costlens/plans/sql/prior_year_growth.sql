SELECT f.provider_ccn, f.fiscal_year,
  CASE WHEN p.total_revenue <> 0 THEN (f.total_revenue - p.total_revenue) / abs(p.total_revenue) * 100 END AS total_revenue_growth_pct,
  CASE WHEN p.total_operating_expenses <> 0 THEN (f.total_operating_expenses - p.total_operating_expenses) / abs(p.total_operating_expenses) * 100 END AS total_operating_expenses_growth_pct,
  CASE WHEN p.net_income <> 0 THEN (f.net_income - p.net_income) / abs(p.net_income) * 100 END AS net_income_growth_pct
FROM fin f LEFT JOIN fin p ON p.provider_ccn = f.provider_ccn AND p.fiscal_year = f.fiscal_year - 1
