-- Yearly amount, volume and within-top-ten shares of the ten counties with the most
-- conforming loans that carry an amount.
WITH base AS (
  SELECT * FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND county_name IS NOT NULL AND as_of_year IS NOT NULL
), top AS (
  SELECT county_name FROM base GROUP BY county_name
  ORDER BY count(loan_amount_000) DESC, county_name COLLATE c ASC LIMIT 10
), agg AS (
  SELECT as_of_year, county_name,
         CAST(coalesce(sum(loan_amount_000), 0) AS BIGINT) AS total_loan_amount,
         count(*) AS total_loan_volume
  FROM base WHERE county_name IN (SELECT county_name FROM top)
  GROUP BY as_of_year, county_name
)
SELECT as_of_year, county_name, total_loan_amount, total_loan_volume,
       total_loan_amount / 1000 AS amount_000,
       total_loan_volume / 1000 AS volume_000,
       round_even(CAST(total_loan_amount AS DOUBLE)
                  / nullif(CAST(sum(total_loan_amount) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                  * 100 * 100, 0) / 100 AS amount_share,
       round_even(CAST(total_loan_volume AS DOUBLE)
                  / nullif(CAST(sum(total_loan_volume) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                  * 100 * 100, 0) / 100 AS volume_share
FROM agg
