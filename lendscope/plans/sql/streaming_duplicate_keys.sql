-- Loan record keys on more than one row, with their first and last arrival.
SELECT as_of_year, respondent_id, agency_code, sequence_number, count(*) AS row_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM loan_records GROUP BY ALL HAVING count(*) > 1
