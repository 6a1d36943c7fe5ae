SELECT fiscal_year, line_code, sum(cell_value) AS total, count(DISTINCT provider_ccn) AS hospitals
FROM b100 WHERE col_code = '02600' GROUP BY ALL
