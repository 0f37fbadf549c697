-- Rows the per-state export writes: conforming rows of each state present in the enriched loans.
WITH e AS (
  SELECT l.state, l.conventional_conforming_flag
  FROM loan_records l LEFT JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
)
SELECT state, count(*) FILTER (WHERE conventional_conforming_flag = 'Y') AS n_rows
FROM e WHERE state IS NOT NULL GROUP BY state
