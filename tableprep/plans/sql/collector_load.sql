-- Distinct responses per listed team, plus one row for unlisted teams.
WITH u AS (SELECT response_id, ANY_VALUE(collector_id) AS collector_id FROM responses GROUP BY response_id),
per AS (SELECT collector_id, COUNT(*) AS n FROM u GROUP BY collector_id),
rows_ AS (
  SELECT c.collector_id, c.collector_name,
         lower(trim(c.mode, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8199) || chr(8239) || chr(65279))) AS mode,
         CAST(COALESCE(per.n, 0) AS BIGINT) AS responses
  FROM collectors c LEFT JOIN per ON per.collector_id = c.collector_id
  UNION ALL
  SELECT NULL, NULL, NULL, CAST(SUM(n) AS BIGINT) FROM per
  WHERE collector_id NOT IN (SELECT collector_id FROM collectors)
  HAVING SUM(n) > 0
)
SELECT collector_id, collector_name, mode, responses,
       CAST(responses AS DOUBLE) / (SELECT COUNT(*) FROM u) AS share
FROM rows_
