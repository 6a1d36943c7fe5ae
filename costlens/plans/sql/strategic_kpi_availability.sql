six AS (SELECT e.provider_ccn, e.fiscal_year, k.name,
               CASE k.name WHEN 'ar_days' THEN ar_days WHEN 'bad_debt_charity_pct' THEN bad_debt_charity_pct WHEN 'current_ratio' THEN current_ratio
                 WHEN 'expense_per_adjusted_discharge' THEN expense_per_adjusted_discharge WHEN 'medicare_ccr' THEN medicare_ccr ELSE net_margin_pct END AS v
        FROM ext e, (SELECT unnest(['ar_days', 'bad_debt_charity_pct', 'current_ratio', 'expense_per_adjusted_discharge', 'medicare_ccr', 'net_margin_pct']) AS name) k),
per_kpi AS (SELECT provider_ccn, name, max(fiscal_year) AS fiscal_year, count(v) AS filled, arg_max(v IS NULL, fiscal_year) AS missing_now FROM six GROUP BY ALL)
SELECT provider_ccn, max(fiscal_year) AS fiscal_year, CAST(6 - count(*) FILTER (missing_now) AS INTEGER) AS available,
       coalesce(list(name ORDER BY name) FILTER (missing_now), []) AS missing, coalesce(list(name ORDER BY name) FILTER (filled = 0), []) AS never_reported
FROM per_kpi GROUP BY provider_ccn
