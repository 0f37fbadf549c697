-- Each lender's loans, amount, share and rank within every (year, state).
WITH counts AS (
  SELECT l.as_of_year, l.state, i.respondent_name_ts AS lender, count(*) AS loans_count,
         CAST(coalesce(sum(l.loan_amount_000), 0) AS BIGINT) AS total_loan_amount
  FROM loan_records l JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
  WHERE l.conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND l.state IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT as_of_year, state, lender, loans_count, total_loan_amount,
       round_even(CAST(loans_count AS DOUBLE)
                  / CAST(sum(loans_count) OVER (PARTITION BY as_of_year, state) AS DOUBLE)
                  * 100 * 100, 0) / 100 AS share,
       CAST(rank() OVER (PARTITION BY as_of_year, state ORDER BY loans_count DESC) AS INTEGER) AS rank_in_state
FROM counts
