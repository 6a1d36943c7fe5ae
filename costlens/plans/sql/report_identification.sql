t AS (SELECT report_id, lpad(trim(line_code), CAST(greatest(5, length(trim(line_code))) AS INTEGER), '0') AS l, lpad(trim(col_code), CAST(greatest(5, length(trim(col_code))) AS INTEGER), '0') AS c,
             nullif(trim(item_text), '') AS txt
      FROM report_texts WHERE worksheet = 'S200001')
SELECT report_id,
       min(CASE WHEN l = '00300' AND c = '00100' THEN txt END) AS hospital_name,
       min(CASE WHEN l = '00100' AND c = '00100' THEN txt END) AS street,
       min(CASE WHEN l = '00200' AND c = '00100' THEN txt END) AS city,
       min(CASE WHEN l = '00200' AND c = '00200' THEN txt END) AS state,
       min(CASE WHEN l = '00200' AND c = '00300' THEN txt END) AS zip
FROM t GROUP BY report_id
