-- Expected files against the listing: existence, size, digest, status.
SELECT s.file_key, s.file_name, s.official_url, s.local_path, b.path IS NOT NULL AS "exists",
       CAST(CASE WHEN b.path IS NULL THEN 0 ELSE b.length END AS BIGINT) AS size_bytes,
       CASE WHEN b.path IS NULL THEN '' ELSE sha256(b.content) END AS sha256,
       CASE WHEN b.path IS NULL THEN 'missing' WHEN b.length > 0 THEN 'local_existing' ELSE 'empty' END AS status,
       CASE WHEN b.path IS NULL THEN 'not found' ELSE '' END AS error_if_any
FROM source_files s LEFT JOIN file_blobs b ON b.path = 'file:' || s.local_path
