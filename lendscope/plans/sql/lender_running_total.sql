-- Top lenders' counts for 2012-2014 (0 when none) with the sum of earlier years.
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
), grid AS (
  SELECT s.state, s.lender, y.as_of_year,
         CAST(coalesce(c.loans_count, 0) AS BIGINT) AS loans_count
  FROM chosen s CROSS JOIN (VALUES (2012), (2013), (2014)) y(as_of_year)
  LEFT JOIN counts c ON c.state = s.state AND c.lender = s.lender AND c.as_of_year = y.as_of_year
)
SELECT state, lender, as_of_year, loans_count,
       CAST(coalesce(sum(loans_count) OVER (PARTITION BY state, lender ORDER BY as_of_year
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_offset
FROM grid
