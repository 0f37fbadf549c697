-- Purchase and refinance counts per (year, state) with the refinance bar's stacking offset.
WITH counts AS (
  SELECT as_of_year, state,
         count(*) FILTER (WHERE loan_purpose_description = 'Purchase') AS purchase,
         count(*) FILTER (WHERE loan_purpose_description = 'Refinance') AS refinance
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL
    AND loan_purpose_description IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY as_of_year, state
)
SELECT as_of_year, state, 'Purchase' AS loan_purpose_description,
       CAST(purchase AS BIGINT) AS loans_count, CAST(0 AS BIGINT) AS stack_offset FROM counts
UNION ALL
SELECT as_of_year, state, 'Refinance', CAST(refinance AS BIGINT), CAST(purchase AS BIGINT) FROM counts
