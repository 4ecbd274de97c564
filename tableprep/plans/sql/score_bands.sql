-- Score bands: Low below 44, Medium 44 through 61, High above.
SELECT response_id, CASE WHEN fwb_score < 44 THEN 'Low' WHEN fwb_score <= 61 THEN 'Medium' ELSE 'High' END AS fwb_cat
FROM responses WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
