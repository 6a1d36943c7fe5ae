-- Shared definitions for the reference SQL of the queries (DuckDB dialect).
-- Each query file is appended to these definitions; unused ones are ignored.
rpt AS (
  SELECT report_id,
         lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0') AS provider_ccn,
         substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 1, 2) AS state_code,
         CAST(year(try_strptime(fy_end, '%m/%d/%Y')) AS INTEGER) AS fiscal_year,
         report_status,
         CAST(try_strptime(process_date, '%m/%d/%Y') AS DATE) AS process_date,
         npi, control_type, geographic_code,
         CAST(try_strptime(fy_begin, '%m/%d/%Y') AS DATE) AS fy_begin_date,
         CAST(try_strptime(fy_end, '%m/%d/%Y') AS DATE) AS fy_end_date
  FROM cost_reports
),
rk AS (
  SELECT *,
         row_number() OVER (PARTITION BY provider_ccn, fiscal_year
                            ORDER BY report_status DESC NULLS LAST, process_date DESC NULLS LAST, report_id DESC) AS filing_rank,
         count(*) OVER (PARTITION BY provider_ccn, fiscal_year) AS filings
  FROM rpt WHERE fiscal_year IS NOT NULL
),
vcells AS (
  SELECT report_id, worksheet,
         lpad(trim(line_code), CAST(greatest(5, length(trim(line_code))) AS INTEGER), '0') AS line_code,
         lpad(trim(col_code), CAST(greatest(5, length(trim(col_code))) AS INTEGER), '0') AS col_code,
         cell_value
  FROM report_cells
  WHERE worksheet IS NOT NULL AND cell_value IS NOT NULL
    AND regexp_full_match(trim(line_code), '[0-9]+')
    AND regexp_full_match(trim(col_code), '[0-9]+')
),
filed AS (
  SELECT r.provider_ccn, r.state_code, r.fiscal_year, c.worksheet, c.line_code, c.col_code,
         c.report_id, r.report_status, r.process_date, r.filing_rank, max(c.cell_value) AS cell_value
  FROM vcells c JOIN rk r ON c.report_id = r.report_id
  GROUP BY ALL
),
latest AS (
  SELECT report_id, provider_ccn, state_code, fiscal_year, worksheet, line_code, col_code,
         cell_value, report_status, process_date
  FROM filed
  QUALIFY row_number() OVER (PARTITION BY provider_ccn, fiscal_year, worksheet, line_code, col_code
                             ORDER BY filing_rank) = 1
),
rolled_filed AS (
  SELECT provider_ccn, state_code, fiscal_year, worksheet,
         lpad(CAST(CAST(floor(CAST(line_code AS INTEGER) / 100) * 100 AS INTEGER) AS VARCHAR), 5, '0') AS line_code,
         lpad(CAST(CAST(floor(CAST(col_code AS INTEGER) / 100) * 100 AS INTEGER) AS VARCHAR), 5, '0') AS col_code,
         report_id, report_status, process_date, filing_rank, sum(cell_value) AS cell_value
  FROM filed
  GROUP BY ALL
),
rolled AS (
  SELECT report_id, provider_ccn, state_code, fiscal_year, worksheet, line_code, col_code,
         cell_value, report_status, process_date
  FROM rolled_filed
  QUALIFY row_number() OVER (PARTITION BY provider_ccn, fiscal_year, worksheet, line_code, col_code
                             ORDER BY filing_rank) = 1
),
names AS (
  SELECT worksheet, line_code, col_code,
         trim(report_name) AS report_name, trim(line_name) AS line_name, trim(column_name) AS column_name,
         trim(level1) AS level1, trim(level2) AS level2, trim(level3) AS level3, trim(acc_name) AS acc_name
  FROM code_names
  QUALIFY row_number() OVER (PARTITION BY worksheet, line_code, col_code
                             ORDER BY report_name NULLS LAST, line_name NULLS LAST, column_name NULLS LAST,
                                      level1 NULLS LAST, level2 NULLS LAST, level3 NULLS LAST, acc_name NULLS LAST) = 1
),
bs AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         n.line_name, n.level1, n.level2, n.level3, n.acc_name, l.cell_value
  FROM latest l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'G000000' AND l.cell_value <> 0
),
fbc AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         n.line_name, n.level1, n.level2, n.level3, n.acc_name, l.cell_value
  FROM latest l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'G100000'
),
rev AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         trim(regexp_replace(n.line_name, '^PatRev ', '')) AS line_name,
         trim(regexp_replace(n.column_name, '^PatRev ', '')) AS column_name, l.cell_value
  FROM rolled l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'G200000' AND l.cell_value <> 0
),
rexp AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         trim(regexp_replace(n.line_name, '^Rev&Exp ', '')) AS line_name,
         trim(regexp_replace(n.column_name, '^Rev&Exp ', '')) AS column_name, l.cell_value
  FROM rolled l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'G300000' AND l.cell_value <> 0
),
a000 AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         n.line_name, n.column_name, l.cell_value
  FROM rolled l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'A000000'
),
b100_named AS (
  SELECT l.provider_ccn, l.state_code, l.fiscal_year, l.report_id, l.line_code, l.col_code,
         n.line_name, n.column_name, l.cell_value, l.report_status, l.process_date
  FROM rolled l LEFT JOIN names n USING (worksheet, line_code, col_code)
  WHERE l.worksheet = 'B000001'
),
b100_sums AS (
  SELECT provider_ccn, state_code, fiscal_year, line_code,
         sum(CASE WHEN col_code IN ('00000','00100','00200','00300','00400','00500','00600','00700','00800',
                                    '00900','01000','01100','01200','01300','01400','01500','01600','01700',
                                    '01800','01900','02000','02100','02200','02300') THEN cell_value ELSE 0 END) AS sub,
         sum(CASE WHEN col_code = '02500' THEN cell_value ELSE 0 END) AS extra,
         arg_max(report_id, (coalesce(report_status, -1), coalesce(process_date, DATE '0001-01-01'), report_id)) AS report_id
  FROM b100_named
  WHERE col_code IN ('00000','00100','00200','00300','00400','00500','00600','00700','00800',
                     '00900','01000','01100','01200','01300','01400','01500','01600','01700',
                     '01800','01900','02000','02100','02200','02300','02500')
  GROUP BY ALL
),
b100_computed AS (
  SELECT s.provider_ccn, s.state_code, s.fiscal_year, s.report_id, s.line_code, c.col_code,
         (SELECT min(line_name) FROM b100_named x
           WHERE x.provider_ccn = s.provider_ccn AND x.fiscal_year = s.fiscal_year AND x.line_code = s.line_code) AS line_name,
         c.column_name, c.cell_value, TRUE AS is_computed
  FROM b100_sums s,
       LATERAL (VALUES ('02400', 'Subtotal', s.sub), ('02600', 'Total', s.sub + s.extra)) AS c(col_code, column_name, cell_value)
  WHERE c.cell_value <> 0
    AND NOT EXISTS (SELECT 1 FROM b100_named r
                    WHERE r.provider_ccn = s.provider_ccn AND r.fiscal_year = s.fiscal_year
                      AND r.line_code = s.line_code AND r.col_code = c.col_code)
),
b100 AS (
  SELECT provider_ccn, state_code, fiscal_year, report_id, line_code, col_code, line_name, column_name,
         cell_value, FALSE AS is_computed FROM b100_named
  UNION ALL
  SELECT * FROM b100_computed
),
fin AS (
  SELECT provider_ccn, fiscal_year,
         any_value(current_assets) AS current_assets, any_value(fixed_assets) AS fixed_assets,
         any_value(total_assets) AS total_assets, any_value(current_liabilities) AS current_liabilities,
         any_value(total_liabilities) AS total_liabilities, any_value(fund_balance) AS fund_balance,
         any_value(cash_and_securities) AS cash_and_securities, any_value(accounts_receivable) AS accounts_receivable,
         any_value(inpatient_revenue) AS inpatient_revenue, any_value(outpatient_revenue) AS outpatient_revenue,
         any_value(total_revenue) AS total_revenue, any_value(total_operating_expenses) AS total_operating_expenses,
         coalesce(any_value(ni), any_value(total_revenue) - any_value(total_operating_expenses)) AS net_income
  FROM (
    SELECT provider_ccn, fiscal_year,
           sum(CASE WHEN level2 = 'Assets' AND level3 LIKE '%Current%' THEN cell_value ELSE 0 END) AS current_assets,
           sum(CASE WHEN level2 = 'Assets' AND level3 LIKE '%Fixed%' THEN cell_value ELSE 0 END) AS fixed_assets,
           sum(CASE WHEN level2 = 'Assets' THEN cell_value ELSE 0 END) AS total_assets,
           sum(CASE WHEN level2 = 'Liabilities' AND level3 LIKE '%Current%' THEN cell_value ELSE 0 END) AS current_liabilities,
           sum(CASE WHEN level2 = 'Liabilities' THEN cell_value ELSE 0 END) AS total_liabilities,
           sum(CASE WHEN level1 = 'Fund Balances' OR level2 = 'Fund Balances' THEN cell_value ELSE 0 END) AS fund_balance,
           sum(CASE WHEN acc_name LIKE '%Cash%' OR acc_name LIKE '%Marketable%' THEN cell_value ELSE 0 END) AS cash_and_securities,
           sum(CASE WHEN acc_name LIKE '%receivable%' THEN cell_value ELSE 0 END) AS accounts_receivable,
           NULL::DOUBLE AS inpatient_revenue, NULL::DOUBLE AS outpatient_revenue, NULL::DOUBLE AS total_revenue,
           NULL::DOUBLE AS total_operating_expenses, NULL::DOUBLE AS ni
    FROM bs GROUP BY ALL
    UNION ALL
    SELECT provider_ccn, fiscal_year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           sum(CASE WHEN line_name LIKE '%Inpatient%' THEN cell_value ELSE 0 END),
           sum(CASE WHEN line_name LIKE '%Outpatient%' THEN cell_value ELSE 0 END),
           sum(cell_value), NULL, NULL
    FROM rev GROUP BY ALL
    UNION ALL
    SELECT provider_ccn, fiscal_year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           sum(cell_value), NULL
    FROM rexp GROUP BY ALL
    UNION ALL
    SELECT provider_ccn, fiscal_year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           nullif(sum(CASE WHEN acc_name = 'Net income (loss)' THEN cell_value ELSE 0 END), 0)
    FROM fbc GROUP BY ALL
  ) GROUP BY provider_ccn, fiscal_year
),
kpis AS (
  SELECT provider_ccn, fiscal_year,
    CASE WHEN total_revenue > 0 THEN (total_revenue - total_operating_expenses) / total_revenue * 100 END AS operating_margin_pct,
    CASE WHEN total_revenue > 0 THEN net_income / total_revenue * 100 END AS net_margin_pct,
    CASE WHEN total_revenue > 0 THEN net_income / total_revenue * 100 END AS total_margin_pct,
    CASE WHEN current_liabilities > 0 THEN current_assets / current_liabilities END AS current_ratio,
    CASE WHEN total_operating_expenses > 0 THEN cash_and_securities / (total_operating_expenses / 365) END AS days_cash_on_hand,
    (current_assets - current_liabilities) / 1000000 AS working_capital,
    CASE WHEN total_revenue > 0 THEN outpatient_revenue / total_revenue * 100 END AS outpatient_revenue_pct,
    CASE WHEN total_revenue > 0 THEN inpatient_revenue / total_revenue * 100 END AS inpatient_revenue_pct,
    CASE WHEN total_assets > 0 THEN total_revenue / total_assets END AS asset_turnover_ratio,
    CASE WHEN fixed_assets > 0 THEN total_revenue / fixed_assets END AS fixed_asset_turnover,
    CASE WHEN total_revenue > 0 THEN accounts_receivable / (total_revenue / 365) END AS ar_days,
    CASE WHEN total_revenue > 0 THEN total_operating_expenses / total_revenue * 100 END AS operating_expense_ratio,
    CASE WHEN fund_balance > 0 THEN total_liabilities / fund_balance END AS debt_to_equity_ratio,
    CASE WHEN total_assets > 0 THEN fund_balance / total_assets * 100 END AS equity_ratio_pct,
    CASE WHEN total_assets > 0 THEN total_liabilities / total_assets * 100 END AS debt_ratio_pct,
    CASE WHEN total_assets > 0 THEN net_income / total_assets * 100 END AS return_on_assets_pct,
    CASE WHEN fund_balance > 0 THEN net_income / fund_balance * 100 END AS return_on_equity_pct,
    CASE WHEN lag(total_revenue) OVER w > 0
         THEN (total_revenue - lag(total_revenue) OVER w) / lag(total_revenue) OVER w * 100 END AS revenue_growth_pct
  FROM fin
  WINDOW w AS (PARTITION BY provider_ccn ORDER BY fiscal_year)
),
meta AS (
  SELECT DISTINCT lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0') AS provider_ccn,
         substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 1, 2) AS state_code,
         CASE WHEN NOT regexp_full_match(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), '[0-9]{6}') THEN 'Unknown'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 1 AND 899 THEN 'Short Term Acute Care'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 1300 AND 1399 THEN 'Critical Access'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 2000 AND 2299 THEN 'Long Term'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 3025 AND 3099 THEN 'Rehabilitation'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 3300 AND 3399 THEN 'Children''s'
              WHEN CAST(substr(lpad(trim(provider_ccn), CAST(greatest(6, length(trim(provider_ccn))) AS INTEGER), '0'), 3, 4) AS INTEGER) BETWEEN 4000 AND 4499 THEN 'Psychiatric'
              ELSE 'Other' END AS hospital_type
  FROM cost_reports
),
recv AS (
  SELECT s.provider_ccn, s.fiscal_year, greatest(s.gross + s.allow, 0) AS net_receivables,
         CASE WHEN greatest(s.gross + s.allow, 0) > 0 AND f.total_revenue > 0
              THEN greatest(s.gross + s.allow, 0) / (f.total_revenue / 365) END AS ar_days
  FROM (
    SELECT provider_ccn, fiscal_year,
           sum(CASE WHEN acc_name = 'Accounts Receivable' THEN cell_value ELSE 0 END) AS gross,
           sum(CASE WHEN acc_name LIKE 'Allowances%Receivable' THEN cell_value ELSE 0 END) AS allow
    FROM (SELECT DISTINCT provider_ccn, fiscal_year, acc_name, cell_value FROM bs
          WHERE acc_name = 'Accounts Receivable' OR acc_name LIKE 'Allowances%Receivable')
    GROUP BY ALL
  ) s LEFT JOIN fin f USING (provider_ccn, fiscal_year)
  WHERE s.gross > 0
),
bdc AS (
  SELECT s.provider_ccn, s.fiscal_year, s.charity, s.bad_debt, s.recoveries, g.net_patient_revenue,
         (s.charity + s.bad_debt - s.recoveries) / g.net_patient_revenue * 100 AS bad_debt_charity_pct
  FROM (
    SELECT provider_ccn, fiscal_year,
           sum(CASE WHEN line_code = '02000' AND col_code = '00300' THEN cell_value ELSE 0 END) AS charity,
           sum(CASE WHEN line_code = '02500' THEN cell_value ELSE 0 END) AS bad_debt,
           sum(CASE WHEN line_code = '02600' AND col_code = '00100' THEN cell_value ELSE 0 END) AS recoveries
    FROM latest WHERE worksheet = 'S100001' AND line_code IN ('02000', '02500', '02600')
    GROUP BY ALL
  ) s JOIN (
    SELECT provider_ccn, fiscal_year, sum(cell_value) AS net_patient_revenue
    FROM latest WHERE worksheet = 'G300000' AND line_code = '00300' AND cell_value > 0
    GROUP BY ALL
  ) g USING (provider_ccn, fiscal_year)
  WHERE g.net_patient_revenue > 0
    AND (s.charity + s.bad_debt - s.recoveries) / g.net_patient_revenue * 100 BETWEEN 0 AND 100
),
ccr AS (
  SELECT provider_ccn, fiscal_year, cell_value AS medicare_ccr FROM latest
  WHERE worksheet = 'S100001' AND line_code = '00100' AND col_code = '00100' AND cell_value > 0 AND cell_value < 1.5
),
epd AS (
  SELECT f.provider_ccn, f.fiscal_year, d.adjusted_discharges,
         f.total_operating_expenses / d.adjusted_discharges AS expense_per_adjusted_discharge
  FROM fin f LEFT JOIN (
    SELECT provider_ccn, fiscal_year, cell_value AS adjusted_discharges FROM latest
    WHERE worksheet = 'S300001' AND line_code = '01400' AND col_code = '01500' AND cell_value > 0
  ) d USING (provider_ccn, fiscal_year)
),
ext AS (
  SELECT k.* REPLACE (coalesce(r.ar_days, k.ar_days) AS ar_days),
         e.expense_per_adjusted_discharge, c.medicare_ccr, b.bad_debt_charity_pct, r.net_receivables
  FROM kpis k
  LEFT JOIN epd e USING (provider_ccn, fiscal_year)
  LEFT JOIN ccr c USING (provider_ccn, fiscal_year)
  LEFT JOIN bdc b USING (provider_ccn, fiscal_year)
  LEFT JOIN recv r USING (provider_ccn, fiscal_year)
),
ext_long AS (
  SELECT provider_ccn, fiscal_year, kpi_name, value FROM (
    UNPIVOT (SELECT provider_ccn, fiscal_year,
                    operating_margin_pct, current_ratio, days_cash_on_hand, outpatient_revenue_pct,
                    asset_turnover_ratio, ar_days, debt_to_equity_ratio, equity_ratio_pct, net_margin_pct,
                    revenue_growth_pct, inpatient_revenue_pct, operating_expense_ratio, working_capital,
                    debt_ratio_pct, total_margin_pct, return_on_assets_pct, return_on_equity_pct,
                    expense_per_adjusted_discharge, medicare_ccr, bad_debt_charity_pct FROM ext)
    ON COLUMNS(* EXCLUDE (provider_ccn, fiscal_year)) INTO NAME kpi_name VALUE value)
  WHERE value IS NOT NULL
),
ext_meta AS (
  SELECT l.*, m.state_code, m.hospital_type FROM ext_long l JOIN meta m USING (provider_ccn)
),
bench AS (
  SELECT kpi_name,
         CASE WHEN GROUPING(state_code) = 1 AND GROUPING(hospital_type) = 1 THEN 'National'
              WHEN GROUPING(hospital_type) = 1 THEN 'State'
              WHEN GROUPING(state_code) = 1 THEN 'Hospital_Type'
              ELSE 'State_Hospital_Type' END AS benchmark_level,
         state_code, hospital_type, fiscal_year,
         count(value) AS provider_count,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS p75, avg(value) AS mean
  FROM ext_meta
  GROUP BY GROUPING SETS ((kpi_name, fiscal_year), (kpi_name, fiscal_year, state_code),
                          (kpi_name, fiscal_year, hospital_type), (kpi_name, fiscal_year, state_code, hospital_type))
),
best AS (
  SELECT l.provider_ccn, l.fiscal_year, l.kpi_name, l.value,
         coalesce(b1.benchmark_level, b2.benchmark_level, b3.benchmark_level, b4.benchmark_level) AS benchmark_level,
         coalesce(b1.provider_count, b2.provider_count, b3.provider_count, b4.provider_count) AS provider_count,
         CASE WHEN b1.kpi_name IS NOT NULL THEN b1.p25 WHEN b2.kpi_name IS NOT NULL THEN b2.p25
              WHEN b3.kpi_name IS NOT NULL THEN b3.p25 ELSE b4.p25 END AS p25,
         CASE WHEN b1.kpi_name IS NOT NULL THEN b1.median WHEN b2.kpi_name IS NOT NULL THEN b2.median
              WHEN b3.kpi_name IS NOT NULL THEN b3.median ELSE b4.median END AS median,
         CASE WHEN b1.kpi_name IS NOT NULL THEN b1.p75 WHEN b2.kpi_name IS NOT NULL THEN b2.p75
              WHEN b3.kpi_name IS NOT NULL THEN b3.p75 ELSE b4.p75 END AS p75
  FROM ext_meta l
  LEFT JOIN bench b1 ON b1.benchmark_level = 'State_Hospital_Type' AND b1.kpi_name = l.kpi_name
       AND b1.fiscal_year = l.fiscal_year AND b1.state_code = l.state_code AND b1.hospital_type = l.hospital_type
  LEFT JOIN bench b2 ON b2.benchmark_level = 'State' AND b2.kpi_name = l.kpi_name
       AND b2.fiscal_year = l.fiscal_year AND b2.state_code = l.state_code
  LEFT JOIN bench b3 ON b3.benchmark_level = 'Hospital_Type' AND b3.kpi_name = l.kpi_name
       AND b3.fiscal_year = l.fiscal_year AND b3.hospital_type = l.hospital_type
  LEFT JOIN bench b4 ON b4.benchmark_level = 'National' AND b4.kpi_name = l.kpi_name
       AND b4.fiscal_year = l.fiscal_year
),
snap AS (
  SELECT provider_ccn, fiscal_year, npi, control_type, report_status, geographic_code, fy_begin_date, fy_end_date
  FROM rk WHERE filing_rank = 1
)
