el AS (SELECT provider_ccn, fiscal_year, yr, kpi_name, value FROM (SELECT provider_ccn, fiscal_year, row_number() OVER (PARTITION BY provider_ccn ORDER BY fiscal_year DESC) AS yr, operating_margin_pct, current_ratio, days_cash_on_hand, outpatient_revenue_pct, asset_turnover_ratio, ar_days, debt_to_equity_ratio, equity_ratio_pct, net_margin_pct, revenue_growth_pct, inpatient_revenue_pct, operating_expense_ratio, working_capital, debt_ratio_pct, total_margin_pct, return_on_assets_pct, return_on_equity_pct, expense_per_adjusted_discharge, medicare_ccr, bad_debt_charity_pct FROM ext) t UNPIVOT INCLUDE NULLS (value FOR kpi_name IN (operating_margin_pct, current_ratio, days_cash_on_hand, outpatient_revenue_pct, asset_turnover_ratio, ar_days, debt_to_equity_ratio, equity_ratio_pct, net_margin_pct, revenue_growth_pct, inpatient_revenue_pct, operating_expense_ratio, working_capital, debt_ratio_pct, total_margin_pct, return_on_assets_pct, return_on_equity_pct, expense_per_adjusted_discharge, medicare_ccr, bad_debt_charity_pct)))
SELECT provider_ccn, kpi_name, list({'fiscal_year': fiscal_year, 'value': value} ORDER BY fiscal_year) AS series
FROM el WHERE yr <= 5 GROUP BY ALL
