-- Per lender and year: conforming loans, states, and the largest state's share.
WITH counts AS (
  SELECT l.as_of_year, i.respondent_name_ts AS lender, upper(trim(l.state, ' ')) AS s, count(*) AS n
  FROM loan_records l JOIN institutions i USING (as_of_year, respondent_id, agency_code)
  WHERE conventional_conforming_flag = 'Y' AND i.respondent_name_ts IS NOT NULL AND trim(l.state, ' ') <> ''
  GROUP BY ALL
)
SELECT as_of_year, lender, CAST(sum(n) AS BIGINT) AS n_loans, count(*) AS n_states,
       first(s ORDER BY n DESC, s COLLATE c) AS top_state,
       round_even(max(n) / sum(n) * 100, 2) AS top_state_percent
FROM counts GROUP BY 1, 2
