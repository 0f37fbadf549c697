-- Conforming loan count per (year, state) and its percent of the year's count.
WITH counts AS (
  SELECT as_of_year, state, count(*) AS total_confirmed_loans
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY as_of_year, state
)
SELECT as_of_year,
       make_date(as_of_year, 1, 1) AS year_start,
       state,
       total_confirmed_loans,
       round_even(CAST(total_confirmed_loans AS DOUBLE)
                  / CAST(sum(total_confirmed_loans) OVER (PARTITION BY as_of_year) AS DOUBLE)
                  * 100 * 100, 0) / 100 AS percent
FROM counts
