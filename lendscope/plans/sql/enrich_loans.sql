-- Every loan left-joined to its lender-panel rows; nulls in the key match nulls.
SELECT l.*, i.respondent_name_ts, i.respondent_city_ts, i.respondent_state_ts,
       i.respondent_zip_code, i.parent_name_ts, i.assets_000_panel
FROM loan_records l LEFT JOIN institutions i
  ON l.as_of_year IS NOT DISTINCT FROM i.as_of_year
 AND l.respondent_id IS NOT DISTINCT FROM i.respondent_id
 AND l.agency_code IS NOT DISTINCT FROM i.agency_code
