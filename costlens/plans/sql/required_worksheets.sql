SELECT r.provider_ccn, r.fiscal_year, w.worksheet,
       CASE WHEN EXISTS (SELECT 1 FROM latest l WHERE l.provider_ccn = r.provider_ccn AND l.fiscal_year = r.fiscal_year
                         AND l.worksheet = w.worksheet) THEN 'Present' ELSE 'Missing' END AS status
FROM rk r CROSS JOIN (VALUES ('G000000'), ('G100000'), ('G200000'), ('G300000'), ('A000000'), ('S300001')) w(worksheet)
WHERE r.filing_rank = 1
