f AS (SELECT provider_ccn, max(CASE WHEN fiscal_year = 2019 THEN total_revenue END) AS revenue_first,
             max(CASE WHEN fiscal_year = 2023 THEN total_revenue END) AS revenue_last
      FROM fin WHERE fiscal_year IN (2019, 2023) GROUP BY provider_ccn)
SELECT provider_ccn, revenue_first, revenue_last,
       CASE WHEN revenue_first > 0 AND revenue_last > 0 THEN (pow(revenue_last / revenue_first, 1.0 / 4) - 1) * 100 END AS cagr_pct
FROM f
