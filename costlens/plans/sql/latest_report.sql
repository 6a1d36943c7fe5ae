SELECT provider_ccn, fiscal_year, report_id, report_status, process_date, filings FROM rk WHERE filing_rank = 1
