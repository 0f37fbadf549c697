-- Stored nulls in seven columns of the loans left-joined to the lender panel.
WITH e AS (
  SELECT l.*, i.respondent_name_ts, i.respondent_zip_code
  FROM loan_records l LEFT JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
)
SELECT 'loan_amount_000' AS column_name, count(*) FILTER (WHERE loan_amount_000 IS NULL) AS null_count FROM e
UNION ALL SELECT 'respondent_name_ts', count(*) FILTER (WHERE respondent_name_ts IS NULL) FROM e
UNION ALL SELECT 'applicant_income_000', count(*) FILTER (WHERE applicant_income_000 IS NULL) FROM e
UNION ALL SELECT 'ffiec_median_family_income', count(*) FILTER (WHERE ffiec_median_family_income IS NULL) FROM e
UNION ALL SELECT 'tract_to_msa_md_income_pct', count(*) FILTER (WHERE tract_to_msa_md_income_pct IS NULL) FROM e
UNION ALL SELECT 'respondent_zip_code', count(*) FILTER (WHERE respondent_zip_code IS NULL) FROM e
UNION ALL SELECT 'conforming_limit_000', count(*) FILTER (WHERE conforming_limit_000 IS NULL) FROM e
