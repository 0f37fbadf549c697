-- Mean, population variance and std of loan amounts per year and over all years (null year).
SELECT as_of_year, count(loan_amount_000) AS n, avg(loan_amount_000) AS mean,
       var_pop(loan_amount_000) AS var_pop, stddev_pop(loan_amount_000) AS std_pop
FROM loan_records WHERE loan_amount_000 IS NOT NULL GROUP BY as_of_year
UNION ALL
SELECT NULL, count(loan_amount_000), avg(loan_amount_000), var_pop(loan_amount_000), stddev_pop(loan_amount_000)
FROM loan_records WHERE loan_amount_000 IS NOT NULL
