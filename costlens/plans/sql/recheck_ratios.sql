SELECT k.provider_ccn, k.fiscal_year,
  k.operating_margin_pct - CASE WHEN f.total_revenue > 0 THEN (f.total_revenue - f.total_operating_expenses) / f.total_revenue * 100 END AS operating_margin_diff,
  k.current_ratio - CASE WHEN f.current_liabilities > 0 THEN f.current_assets / f.current_liabilities END AS current_ratio_diff,
  coalesce(abs(k.operating_margin_pct - CASE WHEN f.total_revenue > 0 THEN (f.total_revenue - f.total_operating_expenses) / f.total_revenue * 100 END) < 1e-6, TRUE)
  AND coalesce(abs(k.current_ratio - CASE WHEN f.current_liabilities > 0 THEN f.current_assets / f.current_liabilities END) < 1e-6, TRUE) AS matches
FROM kpis k LEFT JOIN fin f USING (provider_ccn, fiscal_year)
