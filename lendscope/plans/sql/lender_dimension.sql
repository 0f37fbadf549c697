-- One row per lender, with the name of its latest named panel year.
WITH panel AS (
  SELECT *, nullif(upper(trim(respondent_name_ts, ' ')), '') AS name FROM institutions
), latest AS (
  SELECT respondent_id, agency_code, name FROM panel WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY respondent_id, agency_code
                             ORDER BY as_of_year DESC, name COLLATE c ASC) = 1
), lenders AS (
  SELECT respondent_id, agency_code FROM institutions UNION SELECT respondent_id, agency_code FROM loan_records
)
SELECT l.respondent_id, l.agency_code, any_value(n.name) AS lender_name, count(DISTINCT p.name) AS n_names,
       min(p.as_of_year) AS first_panel_year, max(p.as_of_year) AS last_panel_year
FROM lenders l
LEFT JOIN panel p ON p.respondent_id = l.respondent_id AND p.agency_code = l.agency_code
LEFT JOIN latest n ON n.respondent_id = l.respondent_id AND n.agency_code = l.agency_code
GROUP BY 1, 2
