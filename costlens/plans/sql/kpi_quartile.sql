q AS (SELECT provider_ccn, fiscal_year, kpi_name,
        CASE WHEN value IS NULL OR p25 IS NULL OR median IS NULL OR p75 IS NULL THEN NULL
             WHEN value <= p25 THEN 'Bottom Quartile' WHEN value <= median THEN 'Below Median'
             WHEN value <= p75 THEN 'Above Median' ELSE 'Top Quartile' END AS raw
      FROM best)
SELECT provider_ccn, fiscal_year, kpi_name,
  CASE WHEN kpi_name IN ('operating_expense_ratio','ar_days','debt_to_equity_ratio','debt_ratio_pct',
                         'expense_per_adjusted_discharge','medicare_ccr','bad_debt_charity_pct')
       THEN CASE raw WHEN 'Bottom Quartile' THEN 'Top Quartile' WHEN 'Top Quartile' THEN 'Bottom Quartile'
                     WHEN 'Below Median' THEN 'Above Median' WHEN 'Above Median' THEN 'Below Median' END
       ELSE raw END AS quartile
FROM q
