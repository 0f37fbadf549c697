-- Lender-years whose loans find no lender-panel row.
SELECT l.as_of_year, l.respondent_id, l.agency_code, count(*) AS n_rows
FROM loan_records l
WHERE NOT EXISTS (
  SELECT 1 FROM institutions i
  WHERE l.as_of_year IS NOT DISTINCT FROM i.as_of_year
    AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
    AND l.agency_code IS NOT DISTINCT FROM i.agency_code)
GROUP BY 1, 2, 3
