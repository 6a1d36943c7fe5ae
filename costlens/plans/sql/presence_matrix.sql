SELECT provider_ccn, CAST(max(CASE WHEN fiscal_year = 2011 THEN 1 ELSE 0 END) AS BIGINT) AS y2011, CAST(max(CASE WHEN fiscal_year = 2012 THEN 1 ELSE 0 END) AS BIGINT) AS y2012, CAST(max(CASE WHEN fiscal_year = 2013 THEN 1 ELSE 0 END) AS BIGINT) AS y2013, CAST(max(CASE WHEN fiscal_year = 2014 THEN 1 ELSE 0 END) AS BIGINT) AS y2014, CAST(max(CASE WHEN fiscal_year = 2015 THEN 1 ELSE 0 END) AS BIGINT) AS y2015, CAST(max(CASE WHEN fiscal_year = 2016 THEN 1 ELSE 0 END) AS BIGINT) AS y2016, CAST(max(CASE WHEN fiscal_year = 2017 THEN 1 ELSE 0 END) AS BIGINT) AS y2017, CAST(max(CASE WHEN fiscal_year = 2018 THEN 1 ELSE 0 END) AS BIGINT) AS y2018, CAST(max(CASE WHEN fiscal_year = 2019 THEN 1 ELSE 0 END) AS BIGINT) AS y2019, CAST(max(CASE WHEN fiscal_year = 2020 THEN 1 ELSE 0 END) AS BIGINT) AS y2020, CAST(max(CASE WHEN fiscal_year = 2021 THEN 1 ELSE 0 END) AS BIGINT) AS y2021, CAST(max(CASE WHEN fiscal_year = 2022 THEN 1 ELSE 0 END) AS BIGINT) AS y2022, CAST(max(CASE WHEN fiscal_year = 2023 THEN 1 ELSE 0 END) AS BIGINT) AS y2023, CAST(max(CASE WHEN fiscal_year = 2024 THEN 1 ELSE 0 END) AS BIGINT) AS y2024
FROM rk WHERE filing_rank = 1 GROUP BY provider_ccn
