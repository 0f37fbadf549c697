-- Loan record keys held by more than one row.
SELECT as_of_year, respondent_id, agency_code, sequence_number, count(*) AS row_count
FROM loan_records GROUP BY ALL HAVING count(*) > 1
