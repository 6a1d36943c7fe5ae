SELECT kpi_name, count(*) AS rows, count(DISTINCT fiscal_year) AS years, count(DISTINCT benchmark_level) AS levels,
       avg(provider_count) AS avg_providers
FROM bench GROUP BY ALL
