-- Loans whose amount is more than 1.96 population standard deviations from the mean.
WITH s AS (
  SELECT avg(loan_amount_000) AS m, stddev_pop(loan_amount_000) AS sd
  FROM loan_records WHERE loan_amount_000 IS NOT NULL
)
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id, loan_amount_000
FROM loan_records, s
WHERE loan_amount_000 IS NOT NULL AND abs(loan_amount_000 - m) > 1.96 * sd
