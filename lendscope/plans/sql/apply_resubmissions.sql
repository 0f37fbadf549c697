-- Loan rows of each filing's highest submission; older submissions and unknown batches left out.
WITH cur AS (
  SELECT batch_id FROM filing_batches
  QUALIFY submission_no = max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code)
)
SELECT * FROM loan_records WHERE batch_id IN (SELECT batch_id FROM cur)
