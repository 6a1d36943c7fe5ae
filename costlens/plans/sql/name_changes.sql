ident AS (SELECT report_id, min(nullif(trim(item_text), '')) AS hospital_name FROM report_texts
          WHERE worksheet = 'S200001' AND lpad(trim(line_code), CAST(greatest(5, length(trim(line_code))) AS INTEGER), '0') = '00300' AND lpad(trim(col_code), CAST(greatest(5, length(trim(col_code))) AS INTEGER), '0') = '00100'
          GROUP BY report_id),
nm AS (SELECT r.provider_ccn, r.fiscal_year, trim(i.hospital_name) AS shown,
              lower(regexp_replace(trim(i.hospital_name), '\s+', ' ', 'g')) AS k
       FROM rk r LEFT JOIN ident i USING (report_id) WHERE r.filing_rank = 1),
ch AS (SELECT provider_ccn, fiscal_year, shown, k,
              lag(shown) OVER (PARTITION BY provider_ccn ORDER BY fiscal_year) AS old_name,
              lag(k) OVER (PARTITION BY provider_ccn ORDER BY fiscal_year) AS old_k
       FROM nm WHERE k IS NOT NULL)
SELECT provider_ccn, fiscal_year, old_name, shown AS new_name FROM ch WHERE old_k IS NOT NULL AND old_k <> k
