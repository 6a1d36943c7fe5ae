v AS (SELECT k.provider_ccn, k.fiscal_year, m.state_code, k.operating_margin_pct AS value
      FROM kpis k JOIN meta m USING (provider_ccn) WHERE k.operating_margin_pct IS NOT NULL),
s AS (SELECT state_code, fiscal_year, avg(value) AS state_mean, stddev_samp(value) AS state_std FROM v GROUP BY ALL),
n AS (SELECT fiscal_year, avg(value) AS national_mean FROM v GROUP BY ALL)
SELECT v.provider_ccn, v.fiscal_year, v.state_code, v.value AS operating_margin_pct, s.state_mean, n.national_mean,
       s.state_std, v.value - s.state_mean AS diff_from_state,
       CASE WHEN s.state_std IS NOT NULL AND s.state_std <> 0 THEN (v.value - s.state_mean) / s.state_std END AS z_state
FROM v JOIN s USING (state_code, fiscal_year) JOIN n USING (fiscal_year)
