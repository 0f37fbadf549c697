-- Loans with state and conforming flag cleaned, or filled from the rows and columns that tell them.
WITH cleaned AS (
  SELECT *, nullif(upper(trim(state, E' \t\r\n')), '') AS s,
         nullif(upper(trim(conventional_conforming_flag, E' \t\r\n')), '') AS f
  FROM loan_records
), codes AS (
  SELECT state_code AS code, min(s) AS of_code FROM cleaned WHERE s IS NOT NULL AND state_code IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT s) = 1
), places AS (
  SELECT county_code AS c, county_name AS n, msa_md AS m, min(s) AS of_place FROM cleaned
  WHERE s IS NOT NULL AND county_code IS NOT NULL AND county_name IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT s) = 1
), filled AS (
  SELECT cleaned.*, coalesce(s, of_code, of_place) AS new_state,
         CASE WHEN f IS NOT NULL THEN f
              WHEN conventional_status = 'Conventional' AND conforming_status = 'Conforming' THEN 'Y'
              WHEN conventional_status IS NOT NULL AND conforming_status IS NOT NULL THEN 'N' END AS new_flag
  FROM cleaned LEFT JOIN codes ON state_code = code
  LEFT JOIN places ON county_code = c AND county_name = n AND msa_md IS NOT DISTINCT FROM m
)
SELECT * EXCLUDE (s, f, new_state, new_flag)
         REPLACE (new_state AS state, new_flag AS conventional_conforming_flag),
       CASE WHEN s = state THEN 'given' WHEN s IS NOT NULL THEN 'cleaned'
            WHEN new_state IS NOT NULL THEN 'filled' END AS state_source,
       CASE WHEN f = conventional_conforming_flag THEN 'given' WHEN f IS NOT NULL THEN 'cleaned'
            WHEN new_flag IS NOT NULL THEN 'filled' END AS flag_source
FROM filled
