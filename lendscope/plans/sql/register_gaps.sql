-- Runs of sequence numbers missing between the smallest and largest one of each current register.
WITH top AS (
  SELECT *, max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code) AS highest
  FROM filing_batches
), numbers AS (
  SELECT DISTINCT as_of_year, respondent_id, agency_code, sequence_number FROM loan_records
  WHERE batch_id IN (SELECT batch_id FROM top WHERE submission_no = highest)
), steps AS (
  SELECT *, lag(sequence_number) OVER (PARTITION BY as_of_year, respondent_id, agency_code
                                       ORDER BY sequence_number) AS previous
  FROM numbers
), runs AS (
  SELECT as_of_year, respondent_id, agency_code, previous + 1 AS first_missing, sequence_number - 1 AS last_missing
  FROM steps WHERE sequence_number - previous > 1
), sent AS (
  SELECT DISTINCT as_of_year, respondent_id, agency_code, sequence_number FROM loan_records
)
SELECT r.*, last_missing - first_missing + 1 AS n_missing, count(s.sequence_number) AS sent_before
FROM runs r LEFT JOIN sent s
  ON r.as_of_year = s.as_of_year AND r.respondent_id = s.respondent_id AND r.agency_code = s.agency_code
  AND s.sequence_number BETWEEN first_missing AND last_missing
GROUP BY ALL
