SELECT 'report_id' AS column_name, count(*) AS records, count(report_id) AS non_null, count(DISTINCT report_id) AS distinct_values FROM report_cells
UNION ALL SELECT 'worksheet', count(*), count(worksheet), count(DISTINCT worksheet) FROM report_cells
UNION ALL SELECT 'line_code', count(*), count(line_code), count(DISTINCT line_code) FROM report_cells
UNION ALL SELECT 'col_code', count(*), count(col_code), count(DISTINCT col_code) FROM report_cells
UNION ALL SELECT 'cell_value', count(*), count(cell_value), count(DISTINCT cell_value) FROM report_cells
