SELECT provider_ccn, fiscal_year, worksheet, line_code, col_code,
  line_code || coalesce(' | ' || nullif(line_name, ''), '') AS row_label,
  col_code || coalesce(' | ' || nullif(column_name, ''), '') AS col_label, cell_value
FROM rolled JOIN names USING (worksheet, line_code, col_code)
WHERE nullif(line_name, '') IS NOT NULL OR nullif(column_name, '') IS NOT NULL
