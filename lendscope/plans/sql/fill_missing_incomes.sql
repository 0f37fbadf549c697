-- Applicant incomes, missing ones filled with the median of the closest group of 30 or more.
WITH readable AS (
  SELECT * REPLACE (upper(trim(state, ' ')) AS state),
         CASE WHEN regexp_matches(trim(applicant_income_000, ' '),
                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(trim(applicant_income_000, ' ') AS DOUBLE) END AS known
  FROM loan_records
), medians AS (
  SELECT *,
    CASE WHEN state IS NOT NULL AND county_name IS NOT NULL AND loan_purpose_description IS NOT NULL
          AND count(known) OVER county >= 30 THEN quantile_cont(known, 0.5) OVER county END AS of_county,
    CASE WHEN state IS NOT NULL AND loan_purpose_description IS NOT NULL
          AND count(known) OVER state >= 30 THEN quantile_cont(known, 0.5) OVER state END AS of_state,
    CASE WHEN count(known) OVER year >= 30 THEN quantile_cont(known, 0.5) OVER year END AS of_year
  FROM readable
  WINDOW county AS (PARTITION BY as_of_year, state, county_name, loan_purpose_description),
         state AS (PARTITION BY as_of_year, state, loan_purpose_description),
         year AS (PARTITION BY as_of_year)
)
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
       coalesce(known, of_county, of_state, of_year) AS income,
       CASE WHEN known IS NOT NULL THEN 'known' WHEN of_county IS NOT NULL THEN 'county'
            WHEN of_state IS NOT NULL THEN 'state' WHEN of_year IS NOT NULL THEN 'year' END AS income_source
FROM medians
