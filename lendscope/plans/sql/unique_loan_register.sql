-- Rows of current submissions, equal ones once; keys with several differing rows are left out.
WITH top AS (
  SELECT *, max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code) AS highest
  FROM filing_batches
), different AS (
  SELECT DISTINCT * FROM loan_records
  WHERE batch_id IN (SELECT batch_id FROM top WHERE submission_no = highest)
)
SELECT * FROM different
QUALIFY count(*) OVER (PARTITION BY as_of_year, respondent_id, agency_code, sequence_number) = 1
