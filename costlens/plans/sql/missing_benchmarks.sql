SELECT e.kpi_name, e.fiscal_year, e.state_code, count(DISTINCT e.provider_ccn) AS hospitals
FROM ext_meta e
WHERE NOT EXISTS (SELECT 1 FROM bench b WHERE b.benchmark_level = 'State' AND b.kpi_name = e.kpi_name
                  AND b.fiscal_year = e.fiscal_year AND b.state_code = e.state_code)
GROUP BY ALL
