-- Conforming-flagged loans above the county conforming limit, per (year, state).
SELECT as_of_year, state, count(*) AS n_loans,
       count(*) FILTER (WHERE loan_amount_000 > conforming_limit_000) AS n_over_limit,
       round_even(CAST(count(*) FILTER (WHERE loan_amount_000 > conforming_limit_000) AS DOUBLE)
                  / CAST(count(*) AS DOUBLE) * 100 * 100, 0) / 100 AS percent
FROM loan_records
WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND loan_amount_000 IS NOT NULL
  AND conforming_limit_000 IS NOT NULL
GROUP BY as_of_year, state
