SELECT report_id, worksheet, line_code, col_code, cell_value FROM report_cells WHERE report_id = 99000001 AND worksheet = 'A000000'
