-- Conforming loans for every mix of the four dimensions; null means all values of a dimension.
SELECT as_of_year, state, county_name, loan_purpose_description,
       count(*) AS n_loans,
       coalesce(sum(loan_amount_000), 0)::BIGINT AS total_loan_amount,
       count(DISTINCT (respondent_id, agency_code)) AS n_lenders
FROM loan_records
WHERE conventional_conforming_flag = 'Y'
GROUP BY CUBE (as_of_year, state, county_name, loan_purpose_description)
HAVING count(*) > 0
   AND (as_of_year IS NOT NULL OR grouping(as_of_year) = 1)
   AND (state IS NOT NULL OR grouping(state) = 1)
   AND (county_name IS NOT NULL OR grouping(county_name) = 1)
   AND (loan_purpose_description IS NOT NULL OR grouping(loan_purpose_description) = 1)
