-- The top-lenders-by-purpose report with one column per purpose, null when absent.
WITH counts AS (
  SELECT l.state, i.respondent_name_ts AS lender, l.loan_purpose_description, count(*) AS loans_count
  FROM loan_records l JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
  WHERE l.conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND l.state IS NOT NULL AND l.loan_purpose_description IS NOT NULL
  GROUP BY 1, 2, 3
), chosen AS (
  SELECT DISTINCT state, lender FROM (
    SELECT state, lender, row_number() OVER (PARTITION BY state
           ORDER BY loans_count DESC, lender COLLATE c ASC, loan_purpose_description COLLATE c ASC) AS rn
    FROM counts) WHERE rn <= 10
)
SELECT c.state, c.lender,
       CAST(sum(loans_count) FILTER (WHERE loan_purpose_description = 'Purchase') AS BIGINT) AS purchase,
       CAST(sum(loans_count) FILTER (WHERE loan_purpose_description = 'Refinance') AS BIGINT) AS refinance
FROM counts c JOIN chosen s ON c.state = s.state AND c.lender = s.lender
GROUP BY c.state, c.lender
