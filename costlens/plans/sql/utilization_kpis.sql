s AS (SELECT provider_ccn, fiscal_year,
        max(CASE WHEN line_code = '01400' AND col_code = '00200' THEN cell_value END) AS beds,
        max(CASE WHEN line_code = '01400' AND col_code = '00300' THEN cell_value END) AS bed_days_available,
        max(CASE WHEN line_code = '01400' AND col_code = '00800' THEN cell_value END) AS inpatient_days,
        max(CASE WHEN line_code = '01400' AND col_code = '01500' THEN cell_value END) AS discharges
      FROM latest WHERE worksheet = 'S300001' GROUP BY ALL),
g AS (SELECT provider_ccn, fiscal_year,
        max(CASE WHEN line_code = '00300' THEN cell_value END) AS npr,
        max(CASE WHEN line_code = '00400' THEN cell_value END) AS opex
      FROM latest WHERE worksheet = 'G300000' AND col_code = '00100' GROUP BY ALL)
SELECT s.provider_ccn, s.fiscal_year, beds, bed_days_available, inpatient_days, discharges,
  CASE WHEN inpatient_days > 0 THEN inpatient_days / 365.0 END AS average_daily_census,
  CASE WHEN bed_days_available > 0 THEN inpatient_days / bed_days_available END * 100 AS occupancy_pct,
  CASE WHEN discharges > 0 THEN inpatient_days / discharges END AS average_length_of_stay,
  CASE WHEN inpatient_days > 0 THEN npr / inpatient_days END AS revenue_per_patient_day,
  CASE WHEN inpatient_days > 0 THEN opex / inpatient_days END AS cost_per_patient_day,
  CASE WHEN discharges > 0 THEN npr / discharges END AS revenue_per_discharge,
  CASE WHEN discharges > 0 THEN opex / discharges END AS cost_per_discharge
FROM s LEFT JOIN g USING (provider_ccn, fiscal_year)
