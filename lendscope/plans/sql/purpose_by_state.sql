-- Per (year, state), conforming loan counts split into purchase and refinance.
SELECT as_of_year, state,
       CAST(nullif(count(*) FILTER (WHERE loan_purpose_description = 'Purchase'), 0) AS BIGINT) AS purchase,
       CAST(nullif(count(*) FILTER (WHERE loan_purpose_description = 'Refinance'), 0) AS BIGINT) AS refinance
FROM loan_records
WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL
  AND loan_purpose_description IS NOT NULL AND as_of_year IS NOT NULL
GROUP BY as_of_year, state
