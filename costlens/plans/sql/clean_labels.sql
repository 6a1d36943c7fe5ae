SELECT worksheet, line_code, col_code, line_name,
       coalesce(trim(regexp_replace(trim(line_name), '^(PatRev |Rev&Exp |OpeExp )', '')), '') AS clean_name,
       coalesce(contains(lower(trim(line_name)), 'total') OR contains(lower(trim(line_name)), 'subtotal') OR contains(lower(trim(line_name)), 'net ') OR contains(lower(trim(line_name)), 'gross') OR contains(lower(trim(line_name)), 'sum of'), FALSE) AS is_subtotal
FROM code_names
