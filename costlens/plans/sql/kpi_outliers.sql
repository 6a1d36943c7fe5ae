v AS (SELECT provider_ccn, fiscal_year, operating_margin_pct AS value FROM kpis WHERE operating_margin_pct IS NOT NULL),
s AS (SELECT fiscal_year, avg(value) AS mean_value, stddev_samp(value) AS std_value FROM v GROUP BY ALL)
SELECT v.provider_ccn, v.fiscal_year, v.value AS operating_margin_pct, s.mean_value, s.std_value,
       (v.value - s.mean_value) / s.std_value AS z
FROM v JOIN s USING (fiscal_year)
WHERE s.std_value IS NOT NULL AND abs(v.value - s.mean_value) > 2 * s.std_value
