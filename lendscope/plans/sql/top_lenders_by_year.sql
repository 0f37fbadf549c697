-- Yearly counts of each state's ten top lenders, chosen from the latest year first.
WITH counts AS (
  SELECT l.state, i.respondent_name_ts AS lender, l.as_of_year, count(*) AS loans_count
  FROM loan_records l JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
  WHERE l.conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND l.state IS NOT NULL
  GROUP BY 1, 2, 3
), chosen AS (
  SELECT DISTINCT state, lender FROM (
    SELECT state, lender, row_number() OVER (PARTITION BY state
           ORDER BY as_of_year DESC, loans_count DESC, lender COLLATE c ASC) AS rn
    FROM counts) WHERE rn <= 10
)
SELECT c.state, c.lender, c.as_of_year, c.loans_count
FROM counts c JOIN chosen s ON c.state = s.state AND c.lender = s.lender
