-- Files received on or after 1 March (UTC) of the year after their filing year.
WITH c AS (SELECT batch_id, count(*) AS n FROM loan_records GROUP BY batch_id),
b AS (
  SELECT *, make_timestamptz(as_of_year + 1, 3, 1, 0, 0, 0, 'UTC') AS deadline FROM filing_batches
)
SELECT b.batch_id, b.as_of_year, b.respondent_id, b.submission_no, b.received_at,
       CAST(floor((epoch_us(b.received_at) - epoch_us(b.deadline)) / 86400000000.0) AS INTEGER) AS days_late,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM b LEFT JOIN c ON c.batch_id = b.batch_id
WHERE b.received_at >= b.deadline
