sized AS (SELECT f.provider_ccn, f.fiscal_year, f.total_revenue, m.hospital_type FROM fin f JOIN meta m USING (provider_ccn) WHERE f.total_revenue > 0),
own AS (SELECT * FROM sized QUALIFY row_number() OVER (PARTITION BY provider_ccn ORDER BY fiscal_year DESC) = 1),
peers AS (SELECT o.provider_ccn, o.fiscal_year, p.provider_ccn AS peer
          FROM own o JOIN sized p ON p.fiscal_year = o.fiscal_year AND p.hospital_type = o.hospital_type AND p.provider_ccn <> o.provider_ccn
          QUALIFY row_number() OVER (PARTITION BY o.provider_ccn
                                     ORDER BY greatest(o.total_revenue, p.total_revenue) / least(o.total_revenue, p.total_revenue), p.provider_ccn) <= 10),
wanted AS (SELECT provider_ccn, fiscal_year, unnest([
  'operating_margin_pct', 'current_ratio', 'days_cash_on_hand', 'outpatient_revenue_pct', 'asset_turnover_ratio', 'ar_days',
  'debt_to_equity_ratio', 'equity_ratio_pct', 'net_margin_pct', 'revenue_growth_pct', 'inpatient_revenue_pct',
  'operating_expense_ratio', 'working_capital', 'debt_ratio_pct', 'total_margin_pct', 'return_on_assets_pct',
  'return_on_equity_pct', 'expense_per_adjusted_discharge', 'medicare_ccr', 'bad_debt_charity_pct']) AS kpi_name FROM own)
SELECT w.provider_ccn, w.fiscal_year, w.kpi_name, any_value(e.value) AS value, count(v.value) AS peer_count,
       quantile_cont(v.value, 0.25) AS p25, quantile_cont(v.value, 0.5) AS median, quantile_cont(v.value, 0.75) AS p75
FROM wanted w LEFT JOIN ext_long e USING (provider_ccn, fiscal_year, kpi_name)
LEFT JOIN peers p ON p.provider_ccn = w.provider_ccn
LEFT JOIN ext_long v ON v.provider_ccn = p.peer AND v.fiscal_year = w.fiscal_year AND v.kpi_name = w.kpi_name
GROUP BY ALL
