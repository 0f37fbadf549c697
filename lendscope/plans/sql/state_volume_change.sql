-- Year-over-year change of each state's conforming loan count.
WITH counts AS (
  SELECT as_of_year, state, count(*) AS total_confirmed_loans
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY as_of_year, state
)
SELECT c.as_of_year, c.state, c.total_confirmed_loans,
       p.total_confirmed_loans AS previous_loans,
       c.total_confirmed_loans - p.total_confirmed_loans AS change,
       round_even(CAST(c.total_confirmed_loans - p.total_confirmed_loans AS DOUBLE)
                  / nullif(CAST(p.total_confirmed_loans AS DOUBLE), 0) * 100 * 100, 0) / 100 AS change_pct
FROM counts c
LEFT JOIN counts p ON p.state = c.state AND p.as_of_year = c.as_of_year - 1
