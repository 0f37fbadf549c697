-- Loans per year and state in four bands of tract income relative to the area.
WITH readable AS (
  SELECT as_of_year, state, conventional_conforming_flag AS flag,
         CASE WHEN regexp_matches(trim(tract_to_msa_md_income_pct, ' '),
                                  '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(tract_to_msa_md_income_pct, ' ') AS DOUBLE) END AS x
  FROM loan_records
), counts AS (
  SELECT as_of_year, state, CASE WHEN x < 50 THEN 'below 50' WHEN x < 80 THEN '50-80'
                                 WHEN x <= 120 THEN '80-120' ELSE 'above 120' END AS income_band,
         count(*) AS n_loans, count(*) FILTER (flag = 'Y') AS conforming_loans
  FROM readable WHERE x IS NOT NULL AND state IS NOT NULL GROUP BY ALL
)
SELECT *, round_even(n_loans / sum(n_loans) OVER (PARTITION BY as_of_year, state) * 100, 2) AS percent FROM counts
