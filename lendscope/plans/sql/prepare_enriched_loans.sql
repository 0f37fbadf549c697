-- Loans left-joined to the lender panel, then labelled by amount decile over the joined rows.
WITH j AS (
  SELECT l.*, i.respondent_name_ts, i.respondent_city_ts, i.respondent_state_ts, i.respondent_zip_code, i.parent_name_ts, i.assets_000_panel
  FROM loan_records l LEFT JOIN institutions i
    ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
   AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
   AND l.agency_code IS NOT DISTINCT FROM i.agency_code
), e AS (
  SELECT list_transform(quantile_cont(loan_amount_000, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
                        lambda x: round(x, 9)) AS edges
  FROM j WHERE loan_amount_000 IS NOT NULL
), b AS (
  SELECT j.*, CASE WHEN loan_amount_000 IS NULL THEN NULL
                   ELSE CAST(1 + len(list_filter(edges[2:10], lambda x: loan_amount_000 > x)) AS INTEGER) END
              AS loan_amount_bin
  FROM j, e
)
SELECT *, ['Small', 'Very_Low', 'Low', 'medium', 'Average', 'Above_Average', 'High_1', 'High_2', 'High_3', 'Very_High'][loan_amount_bin] AS loan_amount_size
FROM b
