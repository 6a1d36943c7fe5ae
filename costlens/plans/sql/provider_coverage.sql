a AS (SELECT DISTINCT lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0') AS provider_ccn FROM cost_reports),
b AS (SELECT DISTINCT trim(prvdr_num) AS provider_ccn FROM provider_file)
SELECT coalesce(a.provider_ccn, b.provider_ccn) AS provider_ccn, a.provider_ccn IS NOT NULL AS in_reports,
       b.provider_ccn IS NOT NULL AS in_file,
       CASE WHEN a.provider_ccn IS NOT NULL AND b.provider_ccn IS NOT NULL THEN 'both'
            WHEN a.provider_ccn IS NOT NULL THEN 'reports_only' ELSE 'file_only' END AS side
FROM a FULL OUTER JOIN b ON a.provider_ccn = b.provider_ccn
