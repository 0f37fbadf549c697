-- Lower-income lending of each lender beside that of lenders of half to twice its size.
WITH top AS (
  SELECT *, max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code) AS highest
  FROM filing_batches
), register AS (
  SELECT * REPLACE (nullif(upper(trim(state, ' ')), '') AS state)
  FROM (SELECT DISTINCT * FROM loan_records
        WHERE batch_id IN (SELECT batch_id FROM top WHERE submission_no = highest))
  QUALIFY count(*) OVER (PARTITION BY as_of_year, respondent_id, agency_code, sequence_number) = 1
), readable AS (
  SELECT as_of_year, state, respondent_id, agency_code,
         CASE WHEN regexp_matches(trim(tract_to_msa_md_income_pct, ' '),
                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(trim(tract_to_msa_md_income_pct, ' ') AS DOUBLE) END AS income
  FROM register WHERE state IS NOT NULL
), lenders AS (
  SELECT as_of_year, state, respondent_id, agency_code, count(*) AS n, count(*) FILTER (income < 80) AS low
  FROM readable WHERE income IS NOT NULL GROUP BY ALL
)
SELECT a.as_of_year, a.state, a.respondent_id, a.agency_code, a.n AS n_loans, a.low AS lower_income_loans,
       count(b.n) AS n_peers, round_even(a.low / a.n * 100, 2) AS percent,
       round_even(sum(b.low) / sum(b.n) * 100, 2) AS peer_percent
FROM lenders a LEFT JOIN lenders b
  ON a.as_of_year = b.as_of_year AND a.state = b.state AND b.n * 2 >= a.n AND b.n <= a.n * 2
  AND (a.respondent_id, a.agency_code) <> (b.respondent_id, b.agency_code)
GROUP BY ALL
