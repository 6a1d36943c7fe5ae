SELECT worksheet, state_code, fiscal_year, count(*) AS cells, count(DISTINCT provider_ccn) AS providers FROM latest GROUP BY ALL
