mst AS (
  SELECT a.provider_ccn, m.state_code, m.hospital_type, l.npi, l.control_type, l.report_status AS last_report_status,
         a.first_year, a.last_year, a.years_reported,
         CASE WHEN a.last_year >= 2023 THEN 'Active' WHEN a.last_year >= 2021 THEN 'Possibly Closed' ELSE 'Likely Closed' END AS status,
         a.years_reported < a.last_year - a.first_year + 1 AS has_gaps
  FROM (SELECT provider_ccn, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
               count(DISTINCT fiscal_year) AS years_reported FROM snap GROUP BY ALL) a
  JOIN snap l ON l.provider_ccn = a.provider_ccn AND l.fiscal_year = a.last_year
  JOIN (SELECT DISTINCT provider_ccn, state_code, hospital_type FROM meta) m ON m.provider_ccn = a.provider_ccn
),
pf AS (
  SELECT trim(prvdr_num) AS provider_ccn, * EXCLUDE (prvdr_num) FROM provider_file
  WHERE prvdr_ctgry_cd = '01'
  QUALIFY row_number() OVER (PARTITION BY trim(prvdr_num) ORDER BY prvdr_num) = 1
),
dir AS (
  SELECT coalesce(m.provider_ccn, f.provider_ccn) AS provider_ccn,
         CASE WHEN m.provider_ccn IS NOT NULL THEN m.hospital_type ELSE
           CASE WHEN NOT regexp_full_match(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), '[0-9]{6}') THEN 'Unknown'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 1 AND 899 THEN 'Short Term Acute Care'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 1300 AND 1399 THEN 'Critical Access'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 2000 AND 2299 THEN 'Long Term'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 3025 AND 3099 THEN 'Rehabilitation'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 3300 AND 3399 THEN 'Children''s'
                WHEN CAST(substr(lpad(trim(f.provider_ccn), CAST(greatest(6, length(trim(f.provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 4000 AND 4499 THEN 'Psychiatric'
                ELSE 'Other' END END AS hospital_type,
         CASE WHEN m.provider_ccn IS NOT NULL THEN m.status
              WHEN f.trmntn_exprtn_dt IS NULL THEN 'Active' ELSE 'Terminated' END AS status,
         trim(f.fac_name) AS hospital_name, trim(f.st_adr) AS street, trim(f.city_name) AS city,
         trim(f.state_cd) AS state_abbrev, trim(f.zip_cd) AS zip, CAST(f.crtfd_bed_cnt AS INTEGER) AS beds,
         trim(f.orgnl_prtcptn_dt) AS certification_date,
         CASE WHEN m.provider_ccn IS NOT NULL AND f.provider_ccn IS NOT NULL THEN 'HCRIS+POS'
              WHEN m.provider_ccn IS NOT NULL THEN 'HCRIS' ELSE 'POS' END AS data_source
  FROM mst m FULL OUTER JOIN pf f ON m.provider_ccn = f.provider_ccn
),
qs AS (
  SELECT d.provider_ccn,
    CAST(50 + CASE WHEN m.npi IS NOT NULL THEN 5 ELSE 0 END + CASE WHEN d.hospital_name IS NOT NULL THEN 15 ELSE 0 END
       + CASE WHEN d.street IS NOT NULL THEN 5 ELSE 0 END + CASE WHEN d.city IS NOT NULL THEN 5 ELSE 0 END
       + CASE WHEN d.state_abbrev IS NOT NULL THEN 5 ELSE 0 END + CASE WHEN d.zip IS NOT NULL THEN 5 ELSE 0 END
       + CASE WHEN d.hospital_type IS NOT NULL AND d.hospital_type <> 'Unknown' THEN 5 ELSE 0 END
       + CASE WHEN m.control_type IS NOT NULL THEN 3 ELSE 0 END
       + CASE WHEN d.certification_date IS NOT NULL THEN 2 ELSE 0 END + CASE WHEN d.beds IS NOT NULL THEN 2 ELSE 0 END AS INTEGER) AS score
  FROM dir d LEFT JOIN mst m USING (provider_ccn)
),
qsb AS (
  SELECT provider_ccn, score, CASE WHEN score >= 80 THEN 'Excellent (80-100)' WHEN score >= 60 THEN 'Good (60-79)'
                                   WHEN score >= 40 THEN 'Fair (40-59)' ELSE 'Poor (<40)' END AS band FROM qs
)
SELECT count(*) AS hospitals, count(*) FILTER (WHERE status = 'Active') AS active,
       count(*) FILTER (WHERE status <> 'Active') AS closed, count(beds) AS with_beds,
       CAST(sum(beds) AS BIGINT) AS total_beds, count(DISTINCT substr(provider_ccn, 1, 2)) AS states,
       count(DISTINCT hospital_type) AS types, count(*) FILTER (WHERE contains(data_source, 'HCRIS')) AS from_reports,
       count(*) FILTER (WHERE data_source = 'POS') AS file_only
FROM dir
