SELECT m.state_code, k.fiscal_year, count(*) AS hospitals, avg(k.operating_margin_pct) AS mean_value,
       stddev_samp(k.operating_margin_pct) AS std_value,
       quantile_cont(k.operating_margin_pct, 0.25) AS p25, quantile_cont(k.operating_margin_pct, 0.5) AS median,
       quantile_cont(k.operating_margin_pct, 0.75) AS p75
FROM kpis k JOIN meta m USING (provider_ccn)
WHERE k.operating_margin_pct IS NOT NULL
GROUP BY ALL
