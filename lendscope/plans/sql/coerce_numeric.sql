-- Applicant income as stored and as a number: null -> 0, plain number -> value, else null.
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
       applicant_income_000 AS raw_value,
       CASE WHEN applicant_income_000 IS NULL THEN 0.0
            WHEN regexp_matches(trim(applicant_income_000), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(applicant_income_000) AS DOUBLE) END AS value
FROM loan_records
