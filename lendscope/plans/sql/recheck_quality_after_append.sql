-- Duplicate-key and outlier checks on the on-time register versus the register with late files added.
WITH late AS (
  SELECT batch_id FROM filing_batches
  WHERE received_at >= make_timestamptz(as_of_year + 1, 3, 1, 0, 0, 0, 'UTC')
), t AS (
  SELECT as_of_year, respondent_id, agency_code, sequence_number,
         CAST(loan_amount_000 AS DOUBLE) AS x,
         batch_id IN (SELECT batch_id FROM late) AS is_new
  FROM loan_records
), s AS (
  SELECT quantile_cont(x, 0.25) FILTER (WHERE NOT is_new) AS o_q1,
         quantile_cont(x, 0.75) FILTER (WHERE NOT is_new) AS o_q3,
         median(x) FILTER (WHERE NOT is_new) AS o_med,
         avg(x) FILTER (WHERE NOT is_new) AS o_mean,
         stddev_pop(x) FILTER (WHERE NOT is_new) AS o_std,
         quantile_cont(x, 0.25) AS a_q1, quantile_cont(x, 0.75) AS a_q3, median(x) AS a_med,
         avg(x) AS a_mean, stddev_pop(x) AS a_std
  FROM t
), m AS (
  SELECT median(abs(x - o_med)) FILTER (WHERE NOT is_new) AS o_mad, median(abs(x - a_med)) AS a_mad
  FROM t, s
), f AS (
  SELECT is_new,
         coalesce(NOT is_new AND (x <= o_q1 - 1.5 * (o_q3 - o_q1) OR x >= o_q3 + 1.5 * (o_q3 - o_q1)), false) AS o_iqr,
         coalesce(x <= a_q1 - 1.5 * (a_q3 - a_q1) OR x >= a_q3 + 1.5 * (a_q3 - a_q1), false) AS n_iqr,
         coalesce(NOT is_new AND abs(x - o_mean) > 1.96 * o_std, false) AS o_z,
         coalesce(abs(x - a_mean) > 1.96 * a_std, false) AS n_z,
         coalesce(NOT is_new AND o_mad > 0 AND abs(x - o_med) / o_mad > 3, false) AS o_mad_flag,
         coalesce(a_mad > 0 AND abs(x - a_med) / a_mad > 3, false) AS n_mad_flag
  FROM t, s, m
), keys AS (
  SELECT count(*) FILTER (WHERE NOT is_new) AS old_n, count(*) AS all_n, count(*) FILTER (WHERE is_new) AS new_n
  FROM t GROUP BY as_of_year, respondent_id, agency_code, sequence_number
)
SELECT 'duplicate_keys' AS "check", CAST(sum(old_n) AS BIGINT) AS rows_before, CAST(sum(all_n) AS BIGINT) AS rows_after,
       count(*) FILTER (WHERE old_n > 1) AS flagged_before, count(*) FILTER (WHERE all_n > 1) AS flagged_after,
       CAST(coalesce(sum(new_n) FILTER (WHERE all_n > 1), 0) AS BIGINT) AS new_rows_flagged,
       CAST(coalesce(sum(old_n) FILTER (WHERE all_n > 1 AND old_n <= 1), 0) AS BIGINT) AS old_rows_newly_flagged,
       CAST(0 AS BIGINT) AS old_rows_cleared
FROM keys
UNION ALL
SELECT 'iqr_amount', count(*) FILTER (WHERE NOT is_new), count(*), count(*) FILTER (WHERE o_iqr),
       count(*) FILTER (WHERE n_iqr), count(*) FILTER (WHERE is_new AND n_iqr),
       count(*) FILTER (WHERE NOT is_new AND n_iqr AND NOT o_iqr), count(*) FILTER (WHERE o_iqr AND NOT n_iqr)
FROM f
UNION ALL
SELECT 'zscore_amount', count(*) FILTER (WHERE NOT is_new), count(*), count(*) FILTER (WHERE o_z),
       count(*) FILTER (WHERE n_z), count(*) FILTER (WHERE is_new AND n_z),
       count(*) FILTER (WHERE NOT is_new AND n_z AND NOT o_z), count(*) FILTER (WHERE o_z AND NOT n_z)
FROM f
UNION ALL
SELECT 'mad_amount', count(*) FILTER (WHERE NOT is_new), count(*), count(*) FILTER (WHERE o_mad_flag),
       count(*) FILTER (WHERE n_mad_flag), count(*) FILTER (WHERE is_new AND n_mad_flag),
       count(*) FILTER (WHERE NOT is_new AND n_mad_flag AND NOT o_mad_flag),
       count(*) FILTER (WHERE o_mad_flag AND NOT n_mad_flag)
FROM f
