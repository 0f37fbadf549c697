-- Herfindahl index and the largest and three largest lenders' shares per (year, state).
WITH counts AS (
  SELECT l.as_of_year, l.state, i.respondent_name_ts AS lender, count(*) AS loans_count
  FROM loan_records l JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
  WHERE l.conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND l.state IS NOT NULL
  GROUP BY 1, 2, 3
), shares AS (
  SELECT as_of_year, state, loans_count,
         loans_count / sum(loans_count) OVER (PARTITION BY as_of_year, state) * 100 AS share,
         row_number() OVER (PARTITION BY as_of_year, state ORDER BY loans_count DESC, lender COLLATE c) AS rn
  FROM counts
)
SELECT as_of_year, state, count(*) AS n_lenders, CAST(sum(loans_count) AS BIGINT) AS n_loans,
       round_even(sum(share * share) * 100, 0) / 100 AS hhi,
       round_even(max(share) FILTER (WHERE rn = 1) * 100, 0) / 100 AS top1_share,
       round_even(sum(share) FILTER (WHERE rn <= 3) * 100, 0) / 100 AS top3_share
FROM shares GROUP BY 1, 2
