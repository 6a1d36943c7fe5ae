SELECT provider_ccn, fiscal_year, operating_margin_pct, current_ratio, days_cash_on_hand, ar_days, net_margin_pct
FROM ext QUALIFY row_number() OVER (PARTITION BY provider_ccn ORDER BY fiscal_year DESC) = 1
