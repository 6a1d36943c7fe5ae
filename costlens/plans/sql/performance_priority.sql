g AS (SELECT *, CASE WHEN value IS NOT NULL AND median IS NOT NULL AND median <> 0 THEN abs(value - median) / abs(median) * 100 END AS gap_pct,
             kpi_name IN ('operating_expense_ratio','ar_days','debt_to_equity_ratio','debt_ratio_pct',
                          'expense_per_adjusted_discharge','medicare_ccr','bad_debt_charity_pct') AS lb
      FROM best)
SELECT provider_ccn, fiscal_year, kpi_name, gap_pct,
       CASE WHEN lb THEN median - value ELSE value - median END AS signed_gap,
       CASE WHEN gap_pct IS NULL THEN 25.0
            WHEN (lb AND value > median) OR (NOT lb AND value < median) THEN 25.0 * (1 + least(gap_pct / 100, 0.5))
            ELSE 25.0 * 0.5 END AS priority
FROM g
