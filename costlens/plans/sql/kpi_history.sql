SELECT provider_ccn, fiscal_year, operating_margin_pct AS value FROM ext
