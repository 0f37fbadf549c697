-- Each distinct non-null filing year with its row count.
SELECT as_of_year, count(*) AS n_rows FROM loan_records WHERE as_of_year IS NOT NULL GROUP BY as_of_year
