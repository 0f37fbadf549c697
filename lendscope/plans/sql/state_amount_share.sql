-- Conforming loan amount per (year, state) and its percent of the year's amount.
WITH sums AS (
  SELECT as_of_year, state, CAST(coalesce(sum(loan_amount_000), 0) AS BIGINT) AS total_loan_amount
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY as_of_year, state
)
SELECT as_of_year, state, total_loan_amount,
       round_even(CAST(total_loan_amount AS DOUBLE)
                  / nullif(CAST(sum(total_loan_amount) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                  * 100 * 100, 0) / 100 AS percent
FROM sums
