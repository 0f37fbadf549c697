-- Lender-panel keys held by more than one row.
SELECT as_of_year, respondent_id, agency_code, count(*) AS row_count
FROM institutions GROUP BY ALL HAVING count(*) > 1
