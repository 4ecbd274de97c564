-- Weighted share of each score band within each normalised region, over distinct responses.
WITH u AS (
  SELECT response_id, ANY_VALUE(fwb_score) AS fwb_score, ANY_VALUE(finalwt) AS finalwt, ANY_VALUE(region) AS region
  FROM responses GROUP BY response_id
),
s AS (
  SELECT lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8199) || chr(8239) || chr(65279))) AS region,
         CASE WHEN fwb_score < 44 THEN 'Low' WHEN fwb_score <= 61 THEN 'Medium' ELSE 'High' END AS fwb_cat,
         CASE WHEN finalwt IS NULL OR isnan(finalwt) OR finalwt IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1.0 ELSE finalwt END AS w
  FROM u WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
),
c AS (SELECT region, fwb_cat, CAST(COUNT(*) AS BIGINT) AS responses, SUM(w) AS weight_sum FROM s GROUP BY region, fwb_cat)
SELECT region, fwb_cat, responses, weight_sum,
       weight_sum / NULLIF(SUM(weight_sum) OVER (PARTITION BY region), 0) AS share
FROM c
