-- Per filing: submissions, files, rows received, declared rows, first and last arrival.
WITH c AS (SELECT batch_id, count(*) AS n FROM loan_records GROUP BY batch_id)
SELECT b.as_of_year, b.respondent_id, b.agency_code,
       count(DISTINCT b.submission_no) AS n_submissions, count(*) AS n_files,
       CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS n_rows,
       CAST(sum(b.declared_rows) AS BIGINT) AS declared_rows,
       min(b.received_at) AS first_received_at, max(b.received_at) AS last_received_at
FROM filing_batches b LEFT JOIN c ON c.batch_id = b.batch_id
GROUP BY 1, 2, 3
