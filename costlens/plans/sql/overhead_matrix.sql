SELECT provider_ccn, fiscal_year, line_code, max(CASE WHEN col_code = '00000' THEN cell_value END) AS c00000, max(CASE WHEN col_code = '00100' THEN cell_value END) AS c00100, max(CASE WHEN col_code = '00200' THEN cell_value END) AS c00200, max(CASE WHEN col_code = '00400' THEN cell_value END) AS c00400, max(CASE WHEN col_code = '00500' THEN cell_value END) AS c00500, max(CASE WHEN col_code = '00700' THEN cell_value END) AS c00700, max(CASE WHEN col_code = '00900' THEN cell_value END) AS c00900, max(CASE WHEN col_code = '01000' THEN cell_value END) AS c01000, max(CASE WHEN col_code = '01300' THEN cell_value END) AS c01300, max(CASE WHEN col_code = '02400' THEN cell_value END) AS c02400, max(CASE WHEN col_code = '02500' THEN cell_value END) AS c02500, max(CASE WHEN col_code = '02600' THEN cell_value END) AS c02600
FROM b100 GROUP BY provider_ccn, fiscal_year, line_code
