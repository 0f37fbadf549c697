-- Lenders active in a state in one year but not in the one before, or the other way round.
WITH active AS (
  SELECT as_of_year AS y, state, respondent_id AS r, agency_code AS a, count(*) AS n FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL GROUP BY ALL
), came AS (
  SELECT y, state, count(*) AS n_lenders, count(*) FILTER (NOT known) AS n_entered,
         coalesce(sum(n) FILTER (NOT known), 0) AS entered_loans
  FROM (SELECT *, EXISTS (FROM active b WHERE b.y = c.y - 1 AND b.state = c.state AND b.r = c.r AND b.a = c.a) AS known
        FROM active c) GROUP BY 1, 2
), went AS (
  SELECT y + 1 AS y, state, count(*) AS n_left, sum(n) AS left_loans
  FROM active c
  WHERE NOT EXISTS (FROM active b WHERE b.y = c.y + 1 AND b.state = c.state AND b.r = c.r AND b.a = c.a) GROUP BY 1, 2
)
SELECT came.y AS as_of_year, came.state, n_lenders,
       CASE WHEN follows THEN n_entered END AS n_entered,
       CASE WHEN follows THEN entered_loans END AS entered_loans,
       CASE WHEN follows THEN coalesce(n_left, 0) END AS n_left,
       CASE WHEN follows THEN coalesce(left_loans, 0) END AS left_loans
FROM (SELECT *, y - 1 IN (SELECT y FROM active) AS follows FROM came) came
LEFT JOIN went ON went.y = came.y AND went.state = came.state
