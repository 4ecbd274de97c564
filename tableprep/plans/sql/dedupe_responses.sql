-- One row per response with its number of copies.
SELECT response_id, ANY_VALUE(respondent_id) AS respondent_id, ANY_VALUE(wave) AS wave,
       ANY_VALUE(submitted_at) AS submitted_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM responses GROUP BY response_id
