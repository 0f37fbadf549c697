-- Rows the selected export writes: every enriched row of the argument's states that are stored.
WITH e AS (
  SELECT l.state
  FROM loan_records l LEFT JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
)
SELECT state, count(*) AS n_rows
FROM e WHERE state IN ('VA', 'MD', 'XX', 'TX')
GROUP BY state
