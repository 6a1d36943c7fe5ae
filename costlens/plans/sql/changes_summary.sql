hist AS (
  SELECT provider_ccn, fiscal_year, 'NPI' AS change_type, old_value, new_value FROM (
    SELECT provider_ccn, fiscal_year, CAST(npi AS VARCHAR) AS new_value,
           lag(CAST(npi AS VARCHAR)) OVER (PARTITION BY provider_ccn ORDER BY fiscal_year) AS old_value
    FROM snap WHERE npi IS NOT NULL) WHERE old_value IS NOT NULL AND old_value <> new_value
  UNION ALL
  SELECT provider_ccn, fiscal_year, 'CONTROL_TYPE', old_value, new_value FROM (
    SELECT provider_ccn, fiscal_year, CAST(control_type AS VARCHAR) AS new_value,
           lag(CAST(control_type AS VARCHAR)) OVER (PARTITION BY provider_ccn ORDER BY fiscal_year) AS old_value
    FROM snap WHERE control_type IS NOT NULL) WHERE old_value IS NOT NULL AND old_value <> new_value
)
SELECT provider_ccn, count(DISTINCT (fiscal_year, change_type)) AS changes,
       count(DISTINCT CASE WHEN change_type = 'NPI' THEN fiscal_year END) AS npi_changes,
       count(DISTINCT CASE WHEN change_type = 'CONTROL_TYPE' THEN fiscal_year END) AS control_changes,
       min(fiscal_year) AS first_change_year, max(fiscal_year) AS last_change_year
FROM hist GROUP BY provider_ccn
