-- Each state's conforming volume share counting only files in time and counting all files.
WITH late AS (
  SELECT batch_id FROM filing_batches
  WHERE received_at >= make_timestamptz(as_of_year + 1, 3, 1, 0, 0, 0, 'UTC')
), c AS (
  SELECT as_of_year, state,
         count(*) FILTER (WHERE batch_id NOT IN (SELECT batch_id FROM late)) AS on_time_loans,
         count(*) FILTER (WHERE batch_id IN (SELECT batch_id FROM late)) AS late_loans
  FROM loan_records
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL AND as_of_year IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT as_of_year, state, on_time_loans, late_loans,
         round_even(CAST(on_time_loans AS DOUBLE)
                    / nullif(CAST(sum(on_time_loans) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                    * 100 * 100, 0) / 100 AS on_time_percent,
         round_even(CAST(on_time_loans + late_loans AS DOUBLE)
                    / nullif(CAST(sum(on_time_loans + late_loans) OVER (PARTITION BY as_of_year) AS DOUBLE), 0)
                    * 100 * 100, 0) / 100 AS percent
  FROM c
)
SELECT *, round_even((percent - on_time_percent) * 100, 0) / 100 AS change_points FROM s
