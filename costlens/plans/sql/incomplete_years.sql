SELECT provider_ccn, count(DISTINCT fiscal_year) AS years, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM rk WHERE filing_rank = 1 GROUP BY ALL HAVING count(DISTINCT fiscal_year) < 5
