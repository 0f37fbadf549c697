-- Files whose declared row count is missing or differs from the rows received.
WITH c AS (SELECT batch_id, count(*) AS n FROM loan_records GROUP BY batch_id)
SELECT b.batch_id, b.declared_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS actual_rows,
       coalesce(c.n, 0) - b.declared_rows AS difference
FROM filing_batches b LEFT JOIN c ON c.batch_id = b.batch_id
WHERE b.declared_rows IS NULL OR b.declared_rows <> coalesce(c.n, 0)
