-- Count, mean and sample deviation of the score per wave.
SELECT wave, CAST(COUNT(*) AS BIGINT) AS n, AVG(CAST(fwb_score AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST(fwb_score AS DOUBLE)) AS std
FROM responses WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
GROUP BY wave ORDER BY wave
