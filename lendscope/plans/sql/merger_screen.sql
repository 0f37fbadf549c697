-- Pairs of lenders whose merger would raise a county's Herfindahl index by over 200 to over 1800.
WITH top AS (
  SELECT *, max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code) AS highest
  FROM filing_batches
), register AS (
  SELECT * REPLACE (nullif(upper(trim(state, ' ')), '') AS state)
  FROM (SELECT DISTINCT * FROM loan_records
        WHERE batch_id IN (SELECT batch_id FROM top WHERE submission_no = highest))
  QUALIFY count(*) OVER (PARTITION BY as_of_year, respondent_id, agency_code, sequence_number) = 1
), lenders AS (
  SELECT as_of_year, state, county_name, respondent_id, agency_code, count(*) AS n
  FROM register
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND county_name IS NOT NULL GROUP BY ALL
), markets AS (
  SELECT as_of_year, state, county_name, sum(n)::BIGINT AS m, sum(n * n)::BIGINT AS squares
  FROM lenders GROUP BY ALL
)
SELECT as_of_year, state, county_name,
       a.respondent_id AS respondent_id_a, a.agency_code AS agency_code_a,
       b.respondent_id AS respondent_id_b, b.agency_code AS agency_code_b, m AS market_loans,
       a.n / m * 100 AS share_a, b.n / m * 100 AS share_b,
       squares / (m * m) * 10000 AS hhi, 20000 * a.n * b.n / (m * m) AS hhi_increase
FROM markets JOIN lenders a USING (as_of_year, state, county_name)
JOIN lenders b USING (as_of_year, state, county_name)
WHERE (a.respondent_id, a.agency_code) < (b.respondent_id, b.agency_code)
  AND 20000 * a.n * b.n > 200 * m * m AND 10000 * (squares + 2 * a.n * b.n) > 1800 * m * m
