-- Per filing: highest submission, its batch count and the loan rows in those batches.
WITH cur AS (
  SELECT * FROM filing_batches
  QUALIFY submission_no = max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code)
), c AS (SELECT batch_id, count(*) AS n FROM loan_records GROUP BY batch_id)
SELECT cur.as_of_year, cur.respondent_id, cur.agency_code,
       max(cur.submission_no) AS current_submission_no,
       count(DISTINCT cur.batch_id) AS batch_count,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS row_count
FROM cur LEFT JOIN c ON c.batch_id = cur.batch_id
GROUP BY 1, 2, 3
