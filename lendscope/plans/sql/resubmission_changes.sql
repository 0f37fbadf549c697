-- Per resubmitted filing: rows and record keys dropped, added or changed against the previous submission.
WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY as_of_year, respondent_id, agency_code
                               ORDER BY submission_no DESC) AS rnk
  FROM filing_batches
), tagged AS (
  SELECT r.batch_id, r.as_of_year AS f_year, r.respondent_id AS f_resp, r.agency_code AS f_agency,
         r.submission_no, r.rnk
  FROM ranked r
  WHERE r.rnk <= 2 AND EXISTS (SELECT 1 FROM ranked x
                               WHERE x.as_of_year = r.as_of_year AND x.respondent_id = r.respondent_id
                                 AND x.agency_code = r.agency_code AND x.rnk = 2)
), per_key AS (
  SELECT t.f_year, t.f_resp, t.f_agency, l.as_of_year, l.respondent_id, l.agency_code, l.sequence_number,
         t.rnk, count(*) AS n, list_sort(list(hash(row(l.as_of_year, l.respondent_id, l.agency_code, l.sequence_number, l.state, l.state_code,
           l.county_code, l.county_name, l.census_tract_number, l.msa_md, l.msa_md_description,
           l.agency_code_description, l.loan_purpose_description, l.loan_type_description,
           l.lien_status_description, l.loan_amount_000, l.applicant_income_000,
           l.ffiec_median_family_income, l.number_of_owner_occupied_units,
           l.tract_to_msa_md_income_pct, l.conforming_limit_000, l.conventional_status,
           l.conforming_status, l.conventional_conforming_flag)))) AS contents
  FROM loan_records l JOIN tagged t ON l.batch_id = t.batch_id
  GROUP BY ALL
), both_sides AS (
  SELECT f_year, f_resp, f_agency,
         sum(n) FILTER (WHERE rnk = 2) AS prev_n, sum(n) FILTER (WHERE rnk = 1) AS cur_n,
         max(contents) FILTER (WHERE rnk = 2) AS prev_contents, max(contents) FILTER (WHERE rnk = 1) AS cur_contents
  FROM per_key GROUP BY f_year, f_resp, f_agency, as_of_year, respondent_id, agency_code, sequence_number
), diff AS (
  SELECT f_year, f_resp, f_agency,
         coalesce(sum(prev_n), 0) AS rows_previous, coalesce(sum(cur_n), 0) AS rows_current,
         count(*) FILTER (WHERE prev_n IS NOT NULL AND cur_n IS NULL) AS keys_dropped,
         count(*) FILTER (WHERE prev_n IS NULL AND cur_n IS NOT NULL) AS keys_added,
         count(*) FILTER (WHERE prev_n IS NOT NULL AND cur_n IS NOT NULL AND prev_contents <> cur_contents) AS keys_changed
  FROM both_sides GROUP BY 1, 2, 3
), numbers AS (
  SELECT f_year, f_resp, f_agency,
         max(submission_no) FILTER (WHERE rnk = 2) AS previous_submission_no,
         max(submission_no) FILTER (WHERE rnk = 1) AS current_submission_no
  FROM tagged GROUP BY 1, 2, 3
)
SELECT n.f_year AS as_of_year, n.f_resp AS respondent_id, n.f_agency AS agency_code,
       n.previous_submission_no, n.current_submission_no,
       CAST(coalesce(d.rows_previous, 0) AS BIGINT) AS rows_previous,
       CAST(coalesce(d.rows_current, 0) AS BIGINT) AS rows_current,
       CAST(coalesce(d.keys_dropped, 0) AS BIGINT) AS keys_dropped,
       CAST(coalesce(d.keys_added, 0) AS BIGINT) AS keys_added,
       CAST(coalesce(d.keys_changed, 0) AS BIGINT) AS keys_changed
FROM numbers n LEFT JOIN diff d ON d.f_year = n.f_year AND d.f_resp = n.f_resp AND d.f_agency = n.f_agency
