iw AS (SELECT provider_ccn, fiscal_year, max(CASE WHEN line_code = '00300' THEN cell_value END) AS net_patient_revenue, max(CASE WHEN line_code = '00400' THEN cell_value END) AS operating_expenses FROM latest WHERE worksheet = 'G300000' AND col_code = '00100' GROUP BY ALL)
SELECT fiscal_year, count(*) AS hospitals, sum(net_patient_revenue) AS net_patient_revenue, sum(operating_expenses) AS operating_expenses,
       CASE WHEN sum(net_patient_revenue) > 0 THEN (sum(net_patient_revenue) - sum(operating_expenses)) / sum(net_patient_revenue) * 100 END AS operating_margin
FROM iw GROUP BY fiscal_year
