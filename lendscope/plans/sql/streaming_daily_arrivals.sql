-- Loan rows per UTC arrival date and filing year, with rows at or after 1 March of the next year.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, as_of_year,
       count(*) AS n_rows,
       count(*) FILTER (WHERE received_at >= make_timestamptz(as_of_year + 1, 3, 1, 0, 0, 0, 'UTC')) AS n_late
FROM loan_records
GROUP BY 1, 2
