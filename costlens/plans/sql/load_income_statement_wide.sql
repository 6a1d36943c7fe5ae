SELECT provider_ccn, state_code, fiscal_year,
       max(CASE WHEN line_code = '00100' THEN cell_value END) AS total_patient_revenue,
       max(CASE WHEN line_code = '00200' THEN cell_value END) AS contractual_allowances,
       max(CASE WHEN line_code = '00300' THEN cell_value END) AS net_patient_revenue,
       max(CASE WHEN line_code = '00400' THEN cell_value END) AS operating_expenses,
       max(CASE WHEN line_code = '00500' THEN cell_value END) AS operating_income,
       max(CASE WHEN line_code = '02500' THEN cell_value END) AS other_income,
       max(CASE WHEN line_code = '02900' THEN cell_value END) AS net_income,
       CASE WHEN coalesce(max(CASE WHEN line_code = '00300' THEN cell_value END), 0) <> 0
            THEN max(CASE WHEN line_code = '00500' THEN cell_value END)
                 / max(CASE WHEN line_code = '00300' THEN cell_value END) * 100 END AS operating_margin,
       CASE WHEN coalesce(max(CASE WHEN line_code = '00300' THEN cell_value END), 0) <> 0
            THEN max(CASE WHEN line_code = '02900' THEN cell_value END)
                 / max(CASE WHEN line_code = '00300' THEN cell_value END) * 100 END AS net_margin
FROM latest WHERE worksheet = 'G300000' AND col_code = '00100'
GROUP BY ALL
