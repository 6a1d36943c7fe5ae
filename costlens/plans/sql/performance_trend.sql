el AS (SELECT provider_ccn, fiscal_year, yr, kpi_name, value FROM (SELECT provider_ccn, fiscal_year, row_number() OVER (PARTITION BY provider_ccn ORDER BY fiscal_year DESC) AS yr, operating_margin_pct, current_ratio, days_cash_on_hand, outpatient_revenue_pct, asset_turnover_ratio, ar_days, debt_to_equity_ratio, equity_ratio_pct, net_margin_pct, revenue_growth_pct, inpatient_revenue_pct, operating_expense_ratio, working_capital, debt_ratio_pct, total_margin_pct, return_on_assets_pct, return_on_equity_pct, expense_per_adjusted_discharge, medicare_ccr, bad_debt_charity_pct FROM ext) t UNPIVOT INCLUDE NULLS (value FOR kpi_name IN (operating_margin_pct, current_ratio, days_cash_on_hand, outpatient_revenue_pct, asset_turnover_ratio, ar_days, debt_to_equity_ratio, equity_ratio_pct, net_margin_pct, revenue_growth_pct, inpatient_revenue_pct, operating_expense_ratio, working_capital, debt_ratio_pct, total_margin_pct, return_on_assets_pct, return_on_equity_pct, expense_per_adjusted_discharge, medicare_ccr, bad_debt_charity_pct))),
g AS (SELECT provider_ccn, kpi_name, max(CASE WHEN yr = 1 THEN fiscal_year END) AS latest_year,
             max(CASE WHEN yr = 1 THEN value END) AS recent, max(CASE WHEN yr = 2 THEN value END) AS older,
             max(yr) AS n FROM el WHERE yr <= 2 GROUP BY ALL),
c AS (SELECT *, n < 2 OR recent IS NULL OR older IS NULL OR older = 0 AS lacking FROM g)
SELECT provider_ccn, kpi_name, latest_year, recent, older,
       CASE WHEN lacking THEN 0.0 ELSE (recent - older) / abs(older) * 100 END AS change_pct,
       CASE WHEN lacking OR abs((recent - older) / abs(older) * 100) < 2 THEN 'stable'
            WHEN (recent - older) / abs(older) * 100 > 0 THEN 'up' ELSE 'down' END AS trend
FROM c
