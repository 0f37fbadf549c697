-- The eleven decile edges, the label of the bin each closes, and that bin's loan count.
WITH e AS (
  SELECT list_transform(quantile_cont(loan_amount_000, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                        lambda x: round(x, 9)) AS edges
  FROM loan_records WHERE loan_amount_000 IS NOT NULL
), b AS (
  SELECT CASE WHEN loan_amount_000 IS NULL THEN NULL
            ELSE CAST(1 + len(list_filter(edges[2:10], lambda x: loan_amount_000 > x)) AS INTEGER) END AS loan_amount_bin FROM loan_records, e
), c AS (
  SELECT loan_amount_bin, count(*) AS n_loans FROM b WHERE loan_amount_bin IS NOT NULL GROUP BY 1
), x AS (
  SELECT CAST(generate_subscripts(edges, 1) - 1 AS INTEGER) AS edge_no, unnest(edges) AS edge FROM e
)
SELECT x.edge_no, CAST(x.edge AS DOUBLE) AS edge,
       CASE WHEN x.edge_no > 0 THEN ['Small', 'Very_Low', 'Low', 'medium', 'Average', 'Above_Average', 'High_1', 'High_2', 'High_3', 'Very_High'][x.edge_no] END AS loan_amount_size,
       CAST(coalesce(c.n_loans, 0) AS BIGINT) AS n_loans
FROM x LEFT JOIN c ON c.loan_amount_bin = x.edge_no
