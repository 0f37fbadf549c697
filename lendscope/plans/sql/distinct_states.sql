-- Each distinct non-null state text with its row count.
SELECT state, count(*) AS n_rows FROM loan_records WHERE state IS NOT NULL GROUP BY state
