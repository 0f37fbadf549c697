-- For each year and month with an arrival, the totals of each filing's highest submission known by then.
WITH files AS (
  SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS arrived FROM filing_batches
), totals AS (
  SELECT batch_id, count(*) AS n, sum(loan_amount_000) AS amount
  FROM loan_records WHERE conventional_conforming_flag = 'Y' GROUP BY 1
), months AS (
  SELECT DISTINCT as_of_year, arrived AS month FROM files
), known AS (
  SELECT m.month, f.*, max(f.submission_no) OVER (
    PARTITION BY m.month, f.as_of_year, f.respondent_id, f.agency_code) AS highest
  FROM months m JOIN files f ON f.as_of_year = m.as_of_year AND f.arrived <= m.month
), state AS (
  SELECT as_of_year, month, CAST(coalesce(sum(n), 0) AS BIGINT) AS conforming_loans,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_loan_amount
  FROM known LEFT JOIN totals USING (batch_id) WHERE submission_no = highest GROUP BY 1, 2
)
SELECT *, conforming_loans - lag(conforming_loans) OVER (PARTITION BY as_of_year ORDER BY month) AS loans_change
FROM state
