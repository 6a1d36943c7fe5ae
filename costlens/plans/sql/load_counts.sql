sheets AS (SELECT * FROM (VALUES ('load_balance_sheet', 'G000000'), ('load_fund_balance_changes', 'G100000'), ('load_patient_revenue', 'G200000'),
                                 ('load_revenue_expenses', 'G300000'), ('load_costs_a000', 'A000000'), ('load_costs_b100', 'B000001')) t(table_name, worksheet)),
filled AS (SELECT 'load_balance_sheet' AS table_name, count(*) AS n, count(*) FILTER (line_name IS NULL) AS u FROM bs
           UNION ALL SELECT 'load_fund_balance_changes', count(*), count(*) FILTER (line_name IS NULL) FROM fbc
           UNION ALL SELECT 'load_patient_revenue', count(*), count(*) FILTER (line_name IS NULL) FROM rev
           UNION ALL SELECT 'load_revenue_expenses', count(*), count(*) FILTER (line_name IS NULL) FROM rexp
           UNION ALL SELECT 'load_costs_a000', count(*), count(*) FILTER (line_name IS NULL) FROM a000
           UNION ALL SELECT 'load_costs_b100', count(*), count(*) FILTER (line_name IS NULL) FROM b100)
SELECT s.table_name, count(c.worksheet) AS cells,
       count(c.worksheet) FILTER (NOT coalesce(regexp_full_match(trim(c.line_code), '[0-9]+') AND regexp_full_match(trim(c.col_code), '[0-9]+'), false)) AS bad_codes,
       any_value(f.n) AS rows, any_value(f.u) AS unlabelled
FROM sheets s JOIN filled f USING (table_name) LEFT JOIN report_cells c USING (worksheet) GROUP BY s.table_name
