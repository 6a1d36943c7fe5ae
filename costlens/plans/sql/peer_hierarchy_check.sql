st AS (SELECT kpi_name, fiscal_year, state_code, hospital_type, provider_count AS state_type FROM bench WHERE benchmark_level = 'State_Hospital_Type')
SELECT st.kpi_name, st.fiscal_year, st.state_code, st.hospital_type,
       n.provider_count AS national, s.provider_count AS state, t.provider_count AS type, st.state_type,
       coalesce(n.provider_count >= s.provider_count AND s.provider_count >= st.state_type AND t.provider_count >= st.state_type, FALSE) AS passed
FROM st
LEFT JOIN bench n ON n.benchmark_level = 'National' AND n.kpi_name = st.kpi_name AND n.fiscal_year = st.fiscal_year
LEFT JOIN bench s ON s.benchmark_level = 'State' AND s.kpi_name = st.kpi_name AND s.fiscal_year = st.fiscal_year AND s.state_code = st.state_code
LEFT JOIN bench t ON t.benchmark_level = 'Hospital_Type' AND t.kpi_name = st.kpi_name AND t.fiscal_year = st.fiscal_year AND t.hospital_type = st.hospital_type
