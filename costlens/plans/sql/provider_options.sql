p AS (SELECT l.provider_ccn, count(DISTINCT l.fiscal_year) AS years FROM latest l GROUP BY ALL)
SELECT p.provider_ccn, m.hospital_type, m.state_code, p.years,
       p.provider_ccn || ' - ' || m.hospital_type || ' (State ' || m.state_code || ', ' || CAST(p.years AS VARCHAR) || ' years)' AS label
FROM p JOIN (SELECT DISTINCT provider_ccn, state_code, hospital_type FROM meta) m USING (provider_ccn)
