v AS (SELECT report_id,
        coalesce(regexp_full_match(trim(provider_ccn), '[0-9]{1,6}') AND TRY_CAST(trim(provider_ccn) AS INTEGER) BETWEEN 1 AND 999999, FALSE) AS ccn_ok,
        coalesce(year(try_strptime(fy_end, '%m/%d/%Y')) BETWEEN 2000 AND 2030, FALSE) AS fy_ok,
        coalesce(regexp_full_match(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 1, 2), '[0-9]{2}')
                 AND TRY_CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 1, 2) AS INTEGER) BETWEEN 1 AND 99, FALSE) AS st_ok,
        report_status IS NOT NULL AS status_ok
      FROM cost_reports)
SELECT report_id, ccn_ok AND fy_ok AND st_ok AND status_ok AS is_valid,
       list_filter([CASE WHEN NOT ccn_ok THEN 'ccn' END, CASE WHEN NOT fy_ok THEN 'fiscal_year' END,
                    CASE WHEN NOT st_ok THEN 'state' END, CASE WHEN NOT status_ok THEN 'status' END], lambda x: x IS NOT NULL) AS reasons
FROM v
