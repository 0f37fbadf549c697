-- Loans whose cleaned applicant income is on or beyond the Tukey fences.
WITH v AS (
  SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
         CASE WHEN applicant_income_000 IS NULL THEN 0.0
              WHEN regexp_matches(trim(applicant_income_000), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(applicant_income_000) AS DOUBLE) END AS value
  FROM loan_records
), q AS (
  SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v WHERE value IS NOT NULL
)
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id, value
FROM v, q
WHERE value IS NOT NULL AND (value <= q1 - 1.5 * (q3 - q1) OR value >= q3 + 1.5 * (q3 - q1))
