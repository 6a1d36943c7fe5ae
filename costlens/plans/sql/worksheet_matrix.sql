SELECT provider_ccn, fiscal_year, line_code, min(line_name) AS line_name, max(CASE WHEN col_code = '00100' THEN cell_value END) AS c00100, max(CASE WHEN col_code = '00200' THEN cell_value END) AS c00200, max(CASE WHEN col_code = '00300' THEN cell_value END) AS c00300, max(CASE WHEN col_code = '00400' THEN cell_value END) AS c00400, max(CASE WHEN col_code = '00500' THEN cell_value END) AS c00500, max(CASE WHEN col_code = '00600' THEN cell_value END) AS c00600, max(CASE WHEN col_code = '00700' THEN cell_value END) AS c00700
FROM a000 GROUP BY provider_ccn, fiscal_year, line_code
