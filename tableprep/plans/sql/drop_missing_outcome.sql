-- Responses whose outcome is present.
SELECT response_id, fwb_score FROM responses WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (SELECT code FROM missing_codes WHERE applies_to IS NULL)
