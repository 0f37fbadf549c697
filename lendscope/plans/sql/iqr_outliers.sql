-- Loans whose amount is on or beyond the Tukey fences of the exact quartiles.
WITH q AS (
  SELECT quantile_cont(loan_amount_000, 0.25) AS q1, quantile_cont(loan_amount_000, 0.75) AS q3
  FROM loan_records WHERE loan_amount_000 IS NOT NULL
)
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id, loan_amount_000
FROM loan_records, q
WHERE loan_amount_000 IS NOT NULL
  AND (loan_amount_000 <= q1 - 1.5 * (q3 - q1) OR loan_amount_000 >= q3 + 1.5 * (q3 - q1))
