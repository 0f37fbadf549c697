-- Distinct lender names and joined loan rows per (year, state).
SELECT l.as_of_year, l.state, count(DISTINCT i.respondent_name_ts) AS n_lenders, count(*) AS n_loans
FROM loan_records l JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
  WHERE l.conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND l.state IS NOT NULL
GROUP BY 1, 2
