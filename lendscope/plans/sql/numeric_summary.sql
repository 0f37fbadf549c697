-- Summary statistics of the readable tract income percents, nulls left out.
WITH v AS (
  SELECT CASE WHEN regexp_matches(trim(tract_to_msa_md_income_pct), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(tract_to_msa_md_income_pct) AS DOUBLE) END AS x
  FROM loan_records
)
SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v WHERE x IS NOT NULL
