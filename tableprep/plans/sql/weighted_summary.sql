-- Plain and weighted mean score and shares at or above 54 and 56.
WITH s AS (
  SELECT CAST(fwb_score AS DOUBLE) AS x, CASE WHEN finalwt IS NULL OR isnan(finalwt) OR finalwt IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1.0 ELSE finalwt END AS w
  FROM responses
  WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
)
SELECT AVG(x) AS unweighted_mean_fwb_score,
       SUM(x * w) / NULLIF(SUM(w), 0) AS weighted_mean_fwb_score,
       AVG(CASE WHEN x >= 54 THEN 1.0 ELSE 0.0 END) AS unweighted_high54_rate,
       SUM(CASE WHEN x >= 54 THEN w ELSE 0.0 END) / NULLIF(SUM(w), 0) AS weighted_high54_rate,
       AVG(CASE WHEN x >= 56 THEN 1.0 ELSE 0.0 END) AS unweighted_high56_rate,
       SUM(CASE WHEN x >= 56 THEN w ELSE 0.0 END) / NULLIF(SUM(w), 0) AS weighted_high56_rate
FROM s
