-- Count, amount and both shares of the year's market per (year, state).
WITH agg AS (
  SELECT as_of_year, state, count(*) AS total_confirmed_loans,
         CAST(coalesce(sum(loan_amount_000), 0) AS BIGINT) AS total_loan_amount
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY as_of_year, state
)
SELECT as_of_year, state, total_confirmed_loans, total_loan_amount,
       round_even(CAST(total_confirmed_loans AS DOUBLE)
                  / nullif(CAST(sum(total_confirmed_loans) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                  * 100 * 100, 0) / 100 AS volume_percent,
       round_even(CAST(total_loan_amount AS DOUBLE)
                  / nullif(CAST(sum(total_loan_amount) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                  * 100 * 100, 0) / 100 AS amount_percent
FROM agg
