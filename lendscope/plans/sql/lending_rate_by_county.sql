-- Conforming purchases and refinances per 1000 owner-occupied homes, per county and year.
WITH top AS (
  SELECT *, max(submission_no) OVER (PARTITION BY as_of_year, respondent_id, agency_code) AS highest
  FROM filing_batches
), register AS (
  SELECT * REPLACE (nullif(upper(trim(state, ' ')), '') AS state)
  FROM (SELECT DISTINCT * FROM loan_records
        WHERE batch_id IN (SELECT batch_id FROM top WHERE submission_no = highest))
  QUALIFY count(*) OVER (PARTITION BY as_of_year, respondent_id, agency_code, sequence_number) = 1
), tracts AS (
  SELECT as_of_year, state, county_name, census_tract_number,
         max(CASE WHEN regexp_matches(trim(number_of_owner_occupied_units, ' '),
                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(trim(number_of_owner_occupied_units, ' ') AS DOUBLE) END) AS homes,
         count(*) FILTER (conventional_conforming_flag = 'Y' AND loan_purpose_description = 'Purchase') AS p,
         count(*) FILTER (conventional_conforming_flag = 'Y' AND loan_purpose_description = 'Refinance') AS r
  FROM register
  WHERE state IS NOT NULL AND county_name IS NOT NULL AND census_tract_number IS NOT NULL GROUP BY ALL
)
SELECT as_of_year, state, county_name, count(*) AS n_tracts, sum(homes) AS homes,
       sum(p)::BIGINT AS purchases, sum(r)::BIGINT AS refinances,
       CASE WHEN sum(homes) > 0 THEN sum(p) * 1000 / sum(homes) END AS purchase_rate,
       CASE WHEN sum(homes) > 0 THEN sum(r) * 1000 / sum(homes) END AS refinance_rate
FROM tracts WHERE homes IS NOT NULL GROUP BY ALL
