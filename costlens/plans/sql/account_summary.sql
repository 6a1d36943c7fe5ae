SELECT fiscal_year, level1, level2, level3, sum(cell_value) AS total, count(*) AS rows,
       count(DISTINCT acc_name) AS accounts, count(DISTINCT provider_ccn) AS providers
FROM bs GROUP BY ALL
