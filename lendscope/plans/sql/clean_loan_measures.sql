-- The four hand-typed measures as numbers: null -> 0, plain number -> value, else null.
SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id,
       CASE WHEN applicant_income_000 IS NULL THEN 0.0 WHEN regexp_matches(trim(applicant_income_000), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(applicant_income_000) AS DOUBLE) END AS applicant_income_000,
       CASE WHEN ffiec_median_family_income IS NULL THEN 0.0 WHEN regexp_matches(trim(ffiec_median_family_income), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(ffiec_median_family_income) AS DOUBLE) END AS ffiec_median_family_income,
       CASE WHEN number_of_owner_occupied_units IS NULL THEN 0.0 WHEN regexp_matches(trim(number_of_owner_occupied_units), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(number_of_owner_occupied_units) AS DOUBLE) END AS number_of_owner_occupied_units,
       CASE WHEN tract_to_msa_md_income_pct IS NULL THEN 0.0 WHEN regexp_matches(trim(tract_to_msa_md_income_pct), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(tract_to_msa_md_income_pct) AS DOUBLE) END AS tract_to_msa_md_income_pct
FROM loan_records
