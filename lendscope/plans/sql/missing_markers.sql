-- Applicant income entries that are blank or short 'NA' markers.
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
       applicant_income_000 AS raw_value, CAST(NULL AS VARCHAR) AS cleaned_value
FROM loan_records
WHERE applicant_income_000 IS NOT NULL
  AND (regexp_matches(applicant_income_000, '^\s*$')
       OR (length(trim(applicant_income_000)) <= 3 AND contains(upper(applicant_income_000), 'NA')))
