SELECT provider_ccn, line_name, CAST(sum(CASE WHEN fiscal_year = 2011 THEN cell_value END) AS DOUBLE) AS y2011, CAST(sum(CASE WHEN fiscal_year = 2012 THEN cell_value END) AS DOUBLE) AS y2012, CAST(sum(CASE WHEN fiscal_year = 2013 THEN cell_value END) AS DOUBLE) AS y2013, CAST(sum(CASE WHEN fiscal_year = 2014 THEN cell_value END) AS DOUBLE) AS y2014, CAST(sum(CASE WHEN fiscal_year = 2015 THEN cell_value END) AS DOUBLE) AS y2015, CAST(sum(CASE WHEN fiscal_year = 2016 THEN cell_value END) AS DOUBLE) AS y2016, CAST(sum(CASE WHEN fiscal_year = 2017 THEN cell_value END) AS DOUBLE) AS y2017, CAST(sum(CASE WHEN fiscal_year = 2018 THEN cell_value END) AS DOUBLE) AS y2018, CAST(sum(CASE WHEN fiscal_year = 2019 THEN cell_value END) AS DOUBLE) AS y2019, CAST(sum(CASE WHEN fiscal_year = 2020 THEN cell_value END) AS DOUBLE) AS y2020, CAST(sum(CASE WHEN fiscal_year = 2021 THEN cell_value END) AS DOUBLE) AS y2021, CAST(sum(CASE WHEN fiscal_year = 2022 THEN cell_value END) AS DOUBLE) AS y2022, CAST(sum(CASE WHEN fiscal_year = 2023 THEN cell_value END) AS DOUBLE) AS y2023, CAST(sum(CASE WHEN fiscal_year = 2024 THEN cell_value END) AS DOUBLE) AS y2024
FROM rev WHERE col_code = '00300' GROUP BY provider_ccn, line_name
