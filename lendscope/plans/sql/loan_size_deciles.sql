-- Every loan's amount decile bin and class label, edges over all loans.
WITH e AS (
  SELECT list_transform(quantile_cont(loan_amount_000, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                        lambda x: round(x, 9)) AS edges
  FROM loan_records WHERE loan_amount_000 IS NOT NULL
), b AS (
  SELECT as_of_year, respondent_id, agency_code, sequence_number, batch_id, loan_amount_000,
         CASE WHEN loan_amount_000 IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(edges[2:10], lambda x: loan_amount_000 > x)) AS INTEGER) END AS loan_amount_bin
  FROM loan_records, e
)
SELECT *, ['Small', 'Very_Low', 'Low', 'medium', 'Average', 'Above_Average', 'High_1', 'High_2', 'High_3', 'Very_High'][loan_amount_bin] AS loan_amount_size FROM b
