v AS (SELECT k.provider_ccn, k.fiscal_year, m.state_code, k.operating_margin_pct AS value
      FROM kpis k JOIN meta m USING (provider_ccn) WHERE k.operating_margin_pct IS NOT NULL)
SELECT provider_ccn, fiscal_year, state_code,
       CAST(rank() OVER (PARTITION BY state_code, fiscal_year ORDER BY value DESC) AS INTEGER) AS state_rank,
       percent_rank() OVER (PARTITION BY state_code, fiscal_year ORDER BY value) * 100 AS state_pct_rank,
       percent_rank() OVER (PARTITION BY fiscal_year ORDER BY value) * 100 AS national_pct_rank
FROM v
