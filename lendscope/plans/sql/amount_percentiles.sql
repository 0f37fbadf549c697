-- Exact quartiles and median of loan amounts per year and over all years (null year).
SELECT as_of_year, count(loan_amount_000) AS n,
       quantile_cont(loan_amount_000, 0.25) AS p25, quantile_cont(loan_amount_000, 0.5) AS median,
       quantile_cont(loan_amount_000, 0.75) AS p75
FROM loan_records WHERE loan_amount_000 IS NOT NULL GROUP BY as_of_year
UNION ALL
SELECT NULL, count(loan_amount_000), quantile_cont(loan_amount_000, 0.25),
       quantile_cont(loan_amount_000, 0.5), quantile_cont(loan_amount_000, 0.75)
FROM loan_records WHERE loan_amount_000 IS NOT NULL
