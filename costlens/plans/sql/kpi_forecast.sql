recent AS (
  SELECT * FROM ext_long QUALIFY row_number() OVER (PARTITION BY provider_ccn, kpi_name ORDER BY fiscal_year DESC) <= 5
)
SELECT provider_ccn, kpi_name, CAST(max(fiscal_year) + 1 AS INTEGER) AS forecast_year,
  avg(value) + regr_slope(value, fiscal_year) * (max(fiscal_year) + 1 - avg(fiscal_year)) AS forecast,
  regr_slope(value, fiscal_year) AS yearly_change, arg_max(value, fiscal_year) AS last_value, CAST(count(*) AS INTEGER) AS years_used
FROM recent GROUP BY ALL HAVING count(*) >= 3
