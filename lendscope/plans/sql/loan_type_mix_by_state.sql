-- Loans per year, state, loan type and lien status, with their and their type's share of the state.
WITH counts AS (
  SELECT as_of_year, state, loan_type_description, lien_status_description, count(*) AS n_loans,
         count(*) FILTER (conventional_conforming_flag = 'Y') AS conforming_loans
  FROM loan_records
  WHERE state IS NOT NULL AND loan_type_description IS NOT NULL AND lien_status_description IS NOT NULL
  GROUP BY ALL
)
SELECT *, round_even(n_loans / sum(n_loans) OVER (PARTITION BY as_of_year, state) * 100, 2) AS percent,
       round_even(sum(n_loans) OVER (PARTITION BY as_of_year, state, loan_type_description)
                  / sum(n_loans) OVER (PARTITION BY as_of_year, state) * 100, 2) AS type_percent
FROM counts
