-- The typed lender panel: missing-value tokens nulled in text columns, rows with a null key part left out.
SELECT
       as_of_year,
       CASE WHEN ltrim(respondent_id) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE respondent_id END AS respondent_id,
       agency_code,
       CASE WHEN ltrim(respondent_name_ts) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE respondent_name_ts END AS respondent_name_ts,
       CASE WHEN ltrim(respondent_city_ts) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE respondent_city_ts END AS respondent_city_ts,
       CASE WHEN ltrim(respondent_state_ts) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE respondent_state_ts END AS respondent_state_ts,
       CASE WHEN ltrim(respondent_zip_code) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE respondent_zip_code END AS respondent_zip_code,
       CASE WHEN ltrim(parent_name_ts) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE parent_name_ts END AS parent_name_ts,
       assets_000_panel
FROM institutions
WHERE as_of_year IS NOT NULL AND respondent_id IS NOT NULL AND agency_code IS NOT NULL
