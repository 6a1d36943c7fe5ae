v AS (SELECT f.provider_ccn, f.fiscal_year, f.total_revenue, m.state_code FROM fin f JOIN meta m USING (provider_ccn)
      WHERE f.total_revenue IS NOT NULL)
SELECT provider_ccn, fiscal_year, total_revenue,
  CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
  CAST(ntile(4) OVER (PARTITION BY fiscal_year ORDER BY total_revenue DESC, provider_ccn) AS INTEGER) AS quartile,
  avg(total_revenue) OVER (PARTITION BY state_code, fiscal_year) AS state_mean
FROM v
