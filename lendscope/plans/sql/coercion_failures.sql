-- Rows whose non-null applicant income text is not a plain number.
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
       applicant_income_000 AS raw_value
FROM loan_records
WHERE applicant_income_000 IS NOT NULL
  AND NOT regexp_matches(trim(applicant_income_000), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
