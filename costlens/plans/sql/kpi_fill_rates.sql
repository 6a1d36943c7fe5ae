SELECT 'operating_margin_pct' AS kpi_name, count(*) AS rows, count(operating_margin_pct) AS filled, count(operating_margin_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'current_ratio' AS kpi_name, count(*) AS rows, count(current_ratio) AS filled, count(current_ratio) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'days_cash_on_hand' AS kpi_name, count(*) AS rows, count(days_cash_on_hand) AS filled, count(days_cash_on_hand) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'outpatient_revenue_pct' AS kpi_name, count(*) AS rows, count(outpatient_revenue_pct) AS filled, count(outpatient_revenue_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'asset_turnover_ratio' AS kpi_name, count(*) AS rows, count(asset_turnover_ratio) AS filled, count(asset_turnover_ratio) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'ar_days' AS kpi_name, count(*) AS rows, count(ar_days) AS filled, count(ar_days) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'debt_to_equity_ratio' AS kpi_name, count(*) AS rows, count(debt_to_equity_ratio) AS filled, count(debt_to_equity_ratio) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'equity_ratio_pct' AS kpi_name, count(*) AS rows, count(equity_ratio_pct) AS filled, count(equity_ratio_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'net_margin_pct' AS kpi_name, count(*) AS rows, count(net_margin_pct) AS filled, count(net_margin_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'revenue_growth_pct' AS kpi_name, count(*) AS rows, count(revenue_growth_pct) AS filled, count(revenue_growth_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'inpatient_revenue_pct' AS kpi_name, count(*) AS rows, count(inpatient_revenue_pct) AS filled, count(inpatient_revenue_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'operating_expense_ratio' AS kpi_name, count(*) AS rows, count(operating_expense_ratio) AS filled, count(operating_expense_ratio) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'working_capital' AS kpi_name, count(*) AS rows, count(working_capital) AS filled, count(working_capital) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'debt_ratio_pct' AS kpi_name, count(*) AS rows, count(debt_ratio_pct) AS filled, count(debt_ratio_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'total_margin_pct' AS kpi_name, count(*) AS rows, count(total_margin_pct) AS filled, count(total_margin_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'return_on_assets_pct' AS kpi_name, count(*) AS rows, count(return_on_assets_pct) AS filled, count(return_on_assets_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'return_on_equity_pct' AS kpi_name, count(*) AS rows, count(return_on_equity_pct) AS filled, count(return_on_equity_pct) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'expense_per_adjusted_discharge' AS kpi_name, count(*) AS rows, count(expense_per_adjusted_discharge) AS filled, count(expense_per_adjusted_discharge) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'medicare_ccr' AS kpi_name, count(*) AS rows, count(medicare_ccr) AS filled, count(medicare_ccr) * 100.0 / count(*) AS fill_pct FROM ext
UNION ALL
SELECT 'bad_debt_charity_pct' AS kpi_name, count(*) AS rows, count(bad_debt_charity_pct) AS filled, count(bad_debt_charity_pct) * 100.0 / count(*) AS fill_pct FROM ext
