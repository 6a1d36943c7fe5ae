t AS (SELECT provider_ccn, line_code, min(line_name) AS line_name, min(level2) AS level2, min(level3) AS level3, CAST(coalesce(sum(CASE WHEN fiscal_year = 2011 THEN cell_value END), 0) AS DOUBLE) AS y2011, CAST(coalesce(sum(CASE WHEN fiscal_year = 2012 THEN cell_value END), 0) AS DOUBLE) AS y2012, CAST(coalesce(sum(CASE WHEN fiscal_year = 2013 THEN cell_value END), 0) AS DOUBLE) AS y2013, CAST(coalesce(sum(CASE WHEN fiscal_year = 2014 THEN cell_value END), 0) AS DOUBLE) AS y2014, CAST(coalesce(sum(CASE WHEN fiscal_year = 2015 THEN cell_value END), 0) AS DOUBLE) AS y2015, CAST(coalesce(sum(CASE WHEN fiscal_year = 2016 THEN cell_value END), 0) AS DOUBLE) AS y2016, CAST(coalesce(sum(CASE WHEN fiscal_year = 2017 THEN cell_value END), 0) AS DOUBLE) AS y2017, CAST(coalesce(sum(CASE WHEN fiscal_year = 2018 THEN cell_value END), 0) AS DOUBLE) AS y2018, CAST(coalesce(sum(CASE WHEN fiscal_year = 2019 THEN cell_value END), 0) AS DOUBLE) AS y2019, CAST(coalesce(sum(CASE WHEN fiscal_year = 2020 THEN cell_value END), 0) AS DOUBLE) AS y2020, CAST(coalesce(sum(CASE WHEN fiscal_year = 2021 THEN cell_value END), 0) AS DOUBLE) AS y2021, CAST(coalesce(sum(CASE WHEN fiscal_year = 2022 THEN cell_value END), 0) AS DOUBLE) AS y2022, CAST(coalesce(sum(CASE WHEN fiscal_year = 2023 THEN cell_value END), 0) AS DOUBLE) AS y2023, CAST(coalesce(sum(CASE WHEN fiscal_year = 2024 THEN cell_value END), 0) AS DOUBLE) AS y2024 FROM bs WHERE col_code = '00100' GROUP BY provider_ccn, line_code)
SELECT provider_ccn, line_code, line_name, level2, level3, coalesce(contains(lower(trim(line_name)), 'total') OR contains(lower(trim(line_name)), 'subtotal') OR contains(lower(trim(line_name)), 'net ') OR contains(lower(trim(line_name)), 'gross') OR contains(lower(trim(line_name)), 'sum of'), FALSE) AS is_subtotal, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024 FROM t
