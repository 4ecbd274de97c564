-- Outcome flags at 54 and 56.
SELECT response_id, CAST(fwb_score >= 54 AS INTEGER) AS fwb_high_54, CAST(fwb_score >= 56 AS INTEGER) AS fwb_high_56
FROM responses WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
