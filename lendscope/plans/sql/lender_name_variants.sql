-- Lenders with several panel names, and names shared by several lenders.
SELECT 'names' AS kind, respondent_id, agency_code, CAST(NULL AS VARCHAR) AS respondent_name_ts,
       count(DISTINCT respondent_name_ts) AS n
FROM institutions WHERE respondent_name_ts IS NOT NULL
GROUP BY respondent_id, agency_code
HAVING count(DISTINCT respondent_name_ts) > 1
UNION ALL
SELECT 'shared', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), respondent_name_ts, count(*)
FROM (SELECT DISTINCT respondent_name_ts, respondent_id, agency_code
      FROM institutions WHERE respondent_name_ts IS NOT NULL)
GROUP BY respondent_name_ts
HAVING count(*) > 1
