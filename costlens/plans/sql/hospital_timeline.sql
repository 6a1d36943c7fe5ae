ident AS (SELECT report_id, min(nullif(trim(item_text), '')) AS hospital_name FROM report_texts
          WHERE worksheet = 'S200001' AND lpad(trim(line_code), CAST(greatest(5, length(trim(line_code))) AS INTEGER), '0') = '00300' AND lpad(trim(col_code), CAST(greatest(5, length(trim(col_code))) AS INTEGER), '0') = '00100'
          GROUP BY report_id),
yearly AS (SELECT s.provider_ccn, s.fiscal_year, s.npi, s.control_type, i.hospital_name,
                  lower(regexp_replace(i.hospital_name, '\s+', ' ', 'g')) AS name_key
           FROM snap s JOIN rk r ON r.provider_ccn = s.provider_ccn AND r.fiscal_year = s.fiscal_year AND r.filing_rank = 1
           LEFT JOIN ident i USING (report_id)),
valid AS (SELECT *,
                 last_value(npi IGNORE NULLS) OVER so_far AS valid_npi, last_value(npi IGNORE NULLS) OVER before AS old_npi,
                 last_value(control_type IGNORE NULLS) OVER so_far AS valid_control, last_value(control_type IGNORE NULLS) OVER before AS old_control,
                 last_value(hospital_name IGNORE NULLS) OVER so_far AS valid_name, last_value(name_key IGNORE NULLS) OVER before AS old_key,
                 last_value(hospital_name IGNORE NULLS) OVER whole AS current_name
          FROM yearly
          WINDOW so_far AS (PARTITION BY provider_ccn ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 before AS (PARTITION BY provider_ccn ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 whole AS (PARTITION BY provider_ccn ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT v.provider_ccn, v.fiscal_year, v.valid_name AS hospital_name, v.current_name, v.valid_npi AS npi, v.valid_control AS control_type,
       CAST(coalesce(npi <> old_npi, false) AS BIGINT) + CAST(coalesce(control_type <> old_control, false) AS BIGINT)
         + CAST(coalesce(name_key <> old_key, false) AS BIGINT) AS changes,
       f.total_revenue, f.net_income, k.operating_margin_pct
FROM valid v LEFT JOIN fin f USING (provider_ccn, fiscal_year) LEFT JOIN kpis k USING (provider_ccn, fiscal_year)
