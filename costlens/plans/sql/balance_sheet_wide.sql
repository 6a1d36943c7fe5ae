amounts AS (
  SELECT provider_ccn, fiscal_year, line_code, sum(cell_value) FILTER (col_code BETWEEN '00100' AND '00400') AS v
  FROM latest WHERE worksheet = 'G000000' GROUP BY ALL
),
sheets AS (
  SELECT provider_ccn, fiscal_year, map_from_entries(list((line_code, v))) AS m FROM amounts GROUP BY ALL
)
SELECT provider_ccn, fiscal_year, m['00100'] AS cash, m['00200'] AS temporary_investments, m['00400'] AS receivables,
  m['00400'] - abs(coalesce(m['00600'], 0)) AS receivables_net, m['00700'] AS inventory, m['00800'] AS prepaid,
  m['01100'] AS current_assets, m['01200'] AS land, m['01500'] - abs(coalesce(m['01600'], 0)) AS buildings_net,
  m['02000'] - abs(coalesce(m['02100'], 0)) AS equipment_net, m['03000'] AS fixed_assets, m['03100'] AS investments,
  m['03500'] AS other_assets, m['03600'] AS total_assets, m['03700'] AS accounts_payable, m['03800'] AS salaries_payable,
  m['04000'] AS short_term_debt, m['04300'] AS other_current_liabilities, m['04400'] AS current_liabilities,
  m['04500'] AS mortgage, m['04600'] AS notes_payable, m['04700'] AS unsecured_loans, m['04900'] AS other_long_term,
  m['05000'] AS long_term_liabilities, m['05100'] AS total_liabilities, m['05200'] AS general_fund_balance,
  m['05900'] AS fund_balances, m['06000'] AS liabilities_and_funds, m['03600'] - m['05100'] - m['05900'] AS balance_check
FROM sheets
