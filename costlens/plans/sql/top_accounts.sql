r AS (SELECT provider_ccn, fiscal_year, line_code, acc_name, cell_value,
        CAST(rank() OVER (PARTITION BY provider_ccn, fiscal_year ORDER BY cell_value DESC) AS INTEGER) AS rank
      FROM bs WHERE col_code = '00100')
SELECT * FROM r WHERE rank <= 5
