w AS (SELECT provider_ccn, fiscal_year,
        max(CASE WHEN line_code = '03600' THEN cell_value END) AS total_assets,
        max(CASE WHEN line_code = '05100' THEN cell_value END) AS total_liabilities,
        max(CASE WHEN line_code = '05900' THEN cell_value END) AS total_fund_balances
      FROM latest WHERE worksheet = 'G000000' AND col_code = '00100' GROUP BY ALL)
SELECT provider_ccn, fiscal_year, total_assets, total_liabilities, total_fund_balances,
       total_assets - (total_liabilities + total_fund_balances) AS balance_check,
       CASE WHEN abs(total_assets - (total_liabilities + total_fund_balances)) < 1 THEN 'PASS'
            WHEN abs(total_assets - (total_liabilities + total_fund_balances)) < 100 THEN 'WARNING' ELSE 'FAIL' END AS validation_status
FROM w WHERE total_assets IS NOT NULL AND total_liabilities IS NOT NULL AND total_fund_balances IS NOT NULL
  AND abs(total_assets - (total_liabilities + total_fund_balances)) > 0.01
