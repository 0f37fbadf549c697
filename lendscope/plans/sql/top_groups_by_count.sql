-- The ten counties with the most conforming loans that carry an amount.
SELECT CAST(row_number() OVER (ORDER BY n_loans DESC, county_name COLLATE c ASC) AS INTEGER) AS group_rank,
       county_name, n_loans
FROM (SELECT county_name, count(loan_amount_000) AS n_loans
      FROM loan_records
      WHERE conventional_conforming_flag = 'Y' AND county_name IS NOT NULL
      GROUP BY county_name)
QUALIFY group_rank <= 10
