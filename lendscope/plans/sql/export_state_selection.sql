-- The export argument ' va, md ,XX, Tx,va' resolved to stored states with first positions.
WITH arg AS (
  SELECT upper(trim(s)) AS state, min(i) AS position
  FROM (SELECT unnest(string_split(' va, md ,XX, Tx,va', ',')) AS s,
               unnest(range(1, len(string_split(' va, md ,XX, Tx,va', ',')) + 1)) AS i)
  GROUP BY 1
)
SELECT a.state, CAST(a.position AS INTEGER) AS position
FROM arg a WHERE a.state IN (SELECT state FROM loan_records WHERE state IS NOT NULL)
