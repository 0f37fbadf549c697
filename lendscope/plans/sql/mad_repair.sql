-- Loan amounts with those more than three median absolute deviations out set to the median.
WITH m AS (
  SELECT median(loan_amount_000) AS med FROM loan_records WHERE loan_amount_000 IS NOT NULL
), d AS (
  SELECT median(abs(loan_amount_000 - med)) AS mad FROM loan_records, m WHERE loan_amount_000 IS NOT NULL
)
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id, loan_amount_000,
       CASE WHEN loan_amount_000 IS NULL THEN NULL
            WHEN mad > 0 AND abs(loan_amount_000 - med) / mad > 3 THEN med
            ELSE CAST(loan_amount_000 AS DOUBLE) END AS repaired_amount
FROM loan_records, m, d
