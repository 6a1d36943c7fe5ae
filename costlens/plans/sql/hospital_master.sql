mst AS (
  SELECT a.provider_ccn, m.state_code, m.hospital_type, l.npi, l.control_type, l.report_status AS last_report_status,
         a.first_year, a.last_year, a.years_reported,
         CASE WHEN a.last_year >= 2023 THEN 'Active' WHEN a.last_year >= 2021 THEN 'Possibly Closed' ELSE 'Likely Closed' END AS status,
         a.years_reported < a.last_year - a.first_year + 1 AS has_gaps
  FROM (SELECT provider_ccn, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
               count(DISTINCT fiscal_year) AS years_reported FROM snap GROUP BY ALL) a
  JOIN snap l ON l.provider_ccn = a.provider_ccn AND l.fiscal_year = a.last_year
  JOIN (SELECT DISTINCT provider_ccn, state_code, hospital_type FROM meta) m ON m.provider_ccn = a.provider_ccn
)
SELECT * FROM mst
