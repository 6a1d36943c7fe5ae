t AS (SELECT fiscal_year, line_code, sum(cell_value) AS total, count(DISTINCT provider_ccn) AS hospitals
      FROM a000 WHERE col_code = '00700' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY total DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 20
