b AS (SELECT * FROM bs WHERE col_code = '00100' AND NOT coalesce(contains(lower(trim(line_name)), 'total') OR contains(lower(trim(line_name)), 'subtotal') OR contains(lower(trim(line_name)), 'net ') OR contains(lower(trim(line_name)), 'gross') OR contains(lower(trim(line_name)), 'sum of'), FALSE))
SELECT provider_ccn, fiscal_year, CAST(3 - GROUPING(level2) - GROUPING(level3) - GROUPING(acc_name) AS INTEGER) AS depth,
       level2, level3, acc_name, sum(cell_value) AS total, min(line_code) AS first_line
FROM b
GROUP BY GROUPING SETS ((provider_ccn, fiscal_year), (provider_ccn, fiscal_year, level2),
                        (provider_ccn, fiscal_year, level2, level3), (provider_ccn, fiscal_year, level2, level3, acc_name))
