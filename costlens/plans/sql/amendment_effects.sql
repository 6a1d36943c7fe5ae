firsts AS (SELECT provider_ccn, fiscal_year, report_id AS original_report_id FROM rk
           QUALIFY row_number() OVER (PARTITION BY provider_ccn, fiscal_year ORDER BY process_date NULLS LAST, report_id) = 1),
pairs AS (SELECT provider_ccn, fiscal_year, original_report_id, r.report_id AS governing_report_id
          FROM rk r JOIN firsts USING (provider_ccn, fiscal_year) WHERE r.filing_rank = 1 AND r.report_id <> original_report_id),
olds AS (SELECT p.*, f.worksheet, f.line_code, f.col_code, f.cell_value AS old_value FROM pairs p JOIN filed f ON f.report_id = p.original_report_id),
news AS (SELECT p.*, f.worksheet, f.line_code, f.col_code, f.cell_value AS new_value FROM pairs p JOIN filed f ON f.report_id = p.governing_report_id),
compared AS (SELECT * FROM olds FULL JOIN news
             USING (provider_ccn, fiscal_year, original_report_id, governing_report_id, worksheet, line_code, col_code)),
largest AS (SELECT * FROM compared WHERE old_value <> new_value
            QUALIFY row_number() OVER (PARTITION BY provider_ccn, fiscal_year, worksheet
                                       ORDER BY abs(new_value - old_value) DESC, line_code, col_code) = 1),
counts AS (SELECT provider_ccn, fiscal_year, worksheet, original_report_id, governing_report_id,
                  count(*) FILTER (old_value IS NULL) AS cells_added, count(*) FILTER (new_value IS NULL) AS cells_removed,
                  count(*) FILTER (old_value <> new_value) AS cells_changed, count(*) FILTER (old_value = new_value) AS cells_kept,
                  coalesce(sum(new_value - old_value) FILTER (old_value <> new_value), 0) AS total_change
           FROM compared GROUP BY ALL)
SELECT c.*, l.line_code, l.col_code, l.old_value, l.new_value FROM counts c LEFT JOIN largest l USING (provider_ccn, fiscal_year, worksheet)
