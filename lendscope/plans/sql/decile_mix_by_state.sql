-- Each state's conforming loans over the ten loan-size classes (edges over all loans).
WITH e AS (
  SELECT list_transform(quantile_cont(loan_amount_000, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                        lambda x: round(x, 9)) AS edges
  FROM loan_records WHERE loan_amount_000 IS NOT NULL
), b AS (
  SELECT state, conventional_conforming_flag, CASE WHEN loan_amount_000 IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(edges[2:10], lambda x: loan_amount_000 > x)) AS INTEGER) END AS loan_amount_bin
  FROM loan_records, e WHERE loan_amount_000 IS NOT NULL
), c AS (
  SELECT state, loan_amount_bin, count(*) AS n_loans FROM b
  WHERE conventional_conforming_flag = 'Y' AND state IS NOT NULL
  GROUP BY 1, 2
)
SELECT state, loan_amount_bin, ['Small', 'Very_Low', 'Low', 'medium', 'Average', 'Above_Average', 'High_1', 'High_2', 'High_3', 'Very_High'][loan_amount_bin] AS loan_amount_size, n_loans,
       round_even(CAST(n_loans AS DOUBLE) / CAST(sum(n_loans) OVER (PARTITION BY state) AS DOUBLE)
                  * 100 * 100, 0) / 100 AS percent
FROM c
