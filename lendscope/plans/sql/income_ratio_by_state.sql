-- Applicant income as a percent of the area median family income per (year, state).
WITH v AS (
  SELECT as_of_year, state,
         CASE WHEN regexp_matches(trim(applicant_income_000), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(applicant_income_000) AS DOUBLE) END AS income,
         CASE WHEN regexp_matches(trim(ffiec_median_family_income), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(ffiec_median_family_income) AS DOUBLE) END AS area
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
), r AS (
  SELECT as_of_year, state, income * 1000 / area * 100 AS ratio_pct
  FROM v WHERE income IS NOT NULL AND area > 0
)
SELECT as_of_year, state, count(*) AS n_loans,
       round_even(median(ratio_pct) * 100, 0) / 100 AS median_ratio_pct,
       round_even(CAST(count(*) FILTER (WHERE ratio_pct < 80) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 * 100, 0) / 100
         AS low_income_percent
FROM r GROUP BY 1, 2
