iw AS (SELECT provider_ccn, fiscal_year, max(CASE WHEN line_code = '00300' THEN cell_value END) AS net_patient_revenue, max(CASE WHEN line_code = '00400' THEN cell_value END) AS operating_expenses FROM latest WHERE worksheet = 'G300000' AND col_code = '00100' GROUP BY ALL)
SELECT provider_ccn, fiscal_year, CASE WHEN fiscal_year IN (2020, 2021) THEN 'COVID_ERA' ELSE 'NORMAL' END AS period_flag FROM iw
